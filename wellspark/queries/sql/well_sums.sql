SELECT report_year, api_num, coalesce(sum(COLUMNS('^(gas|oil|water|flared|boe)')), 0)
FROM $formation_rates
GROUP BY report_year, api_num
