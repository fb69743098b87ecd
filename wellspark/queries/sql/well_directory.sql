SELECT api_num, min(report_year) OVER well AS first_year, report_year AS last_year, * EXCLUDE (api_num, report_year)
FROM $leading_completions
WINDOW well AS (PARTITION BY api_num)
QUALIFY report_year = max(report_year) OVER well
