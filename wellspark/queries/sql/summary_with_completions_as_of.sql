SELECT s.report_year, s.api_num, boe_prod, well_type, c.report_year AS snapshot_year,
       well_bore_status, facility_num, county
FROM $production_summary s
ASOF LEFT JOIN $leading_completions c ON s.api_num = c.api_num AND s.report_year >= c.report_year
