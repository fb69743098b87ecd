SELECT report_year, api_num, name, operator_num
FROM $kept_filings
QUALIFY row_number() OVER (PARTITION BY report_year, api_num ORDER BY operator_num, name) = 1
