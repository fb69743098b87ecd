WITH wells AS (SELECT * FROM $production_summary WHERE api_num IS NOT NULL)
SELECT report_year, coalesce(earlier.well_type, 'Absent') AS from_type, coalesce(wells.well_type, 'Absent') AS to_type,
       count(*) AS wells
FROM wells
FULL JOIN (SELECT api_num, report_year + 1 AS report_year, well_type FROM wells) earlier USING (api_num, report_year)
WHERE report_year IN (SELECT report_year FROM production INTERSECT SELECT report_year + 1 FROM production)
GROUP BY ALL
