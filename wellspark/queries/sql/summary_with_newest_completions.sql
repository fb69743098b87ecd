SELECT s.*, c.* EXCLUDE (report_year) RENAME (api_num AS api_num_right)
FROM $production_summary s
LEFT JOIN (
    SELECT * FROM $clean_completions WHERE report_year = (SELECT max(report_year) FROM completions)
) c ON s.api_num = c.api_num
