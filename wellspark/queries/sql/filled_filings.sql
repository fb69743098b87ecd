SELECT report_year, api_num, name, operator_num, prod_days, coalesce(COLUMNS('^(gas|oil|water|flared)_'), 0)
FROM $distinct_filings
