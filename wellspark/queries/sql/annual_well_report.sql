SELECT *
FROM $producing_wells
LEFT JOIN $report_snapshot ON api_num = api_num_right
WHERE report_year BETWEEN 2020 AND 2023
