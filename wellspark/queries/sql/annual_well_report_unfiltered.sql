SELECT coalesce(s.report_year, c.report_year) AS report_year, s.* EXCLUDE (report_year), c.* EXCLUDE (report_year)
FROM (SELECT * FROM $production_summary WHERE report_year BETWEEN 2020 AND 2023) s
FULL JOIN (SELECT *, unnest([2020, 2021, 2022, 2023]) AS report_year FROM $report_snapshot) c
    ON s.report_year = c.report_year AND api_num = api_num_right
