WITH requested AS (
    SELECT DISTINCT feed_id, run_id, unnest(coalesce(report_years, [2020, 2021, 2022, 2023])) AS report_year
    FROM refresh_runs
), named AS (
    SELECT *, 'co ' || report_year || ' Annual Production Summary'
              || CASE WHEN report_year IN (1999, 2000) THEN '-XP.zip' ELSE '-xp.zip' END AS file_name
    FROM requested
    WHERE report_year IS NOT NULL
)
SELECT named.*, content IS NOT NULL AS found, octet_length(content) AS size_bytes, fetched_at
FROM named
LEFT JOIN archives USING (run_id, file_name)
