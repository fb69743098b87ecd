SELECT api_num, report_year, lag(report_year) OVER timeline AS previous_year,
       lag(operator_num) OVER timeline AS from_operator, operator_num AS to_operator
FROM $main_operators
WINDOW timeline AS (PARTITION BY api_num ORDER BY report_year)
QUALIFY from_operator <> to_operator
