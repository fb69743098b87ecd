WITH yearly AS (
    SELECT api_num, report_year,
           coalesce(string_agg(DISTINCT upper(well_bore_status), ',' ORDER BY upper(well_bore_status)), '') AS status
    FROM completions
    WHERE api_num IS NOT NULL
    GROUP BY ALL
)
SELECT api_num, min(report_year) AS from_year, max(report_year) AS to_year, status,
       max(report_year) = (SELECT max(report_year) FROM completions) AS is_current
FROM (
    SELECT *, report_year - row_number() OVER (PARTITION BY api_num, status ORDER BY report_year) AS spell FROM yearly
)
GROUP BY api_num, status, spell
