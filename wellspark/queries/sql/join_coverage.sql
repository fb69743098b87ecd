WITH snapshot AS $report_snapshot, wells AS (
    SELECT *, (SELECT count(*) FROM snapshot WHERE api_num_right = api_num) AS matches
    FROM $production_summary
    WHERE report_year BETWEEN 2020 AND 2023
)
SELECT
    report_year,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_often,
    ((SELECT count(*) FROM snapshot) - sum(matches))::BIGINT AS unused_completions,
    sum(boe_prod) AS boe_prod,
    sum(boe_prod * greatest(matches, 1)) AS joined_boe
FROM wells
GROUP BY report_year
