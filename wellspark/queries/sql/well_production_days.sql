SELECT report_year, api_num, max(prod_days) AS prod_days FROM $kept_filings GROUP BY ALL
