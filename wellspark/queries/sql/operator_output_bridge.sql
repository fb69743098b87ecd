WITH held AS (
    SELECT api_num, operator_num, report_year AS y, sum(boe_prod) AS boe
    FROM $formation_rates WHERE api_num IS NOT NULL AND operator_num IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT *, list(y) OVER (PARTITION BY api_num, operator_num) AS own, list(y) OVER (PARTITION BY api_num) AS anyone
    FROM held
), parts AS (
    SELECT y AS report_year, operator_num, boe, CASE
        WHEN list_contains(own, y - 1) THEN 'kept'
        WHEN list_contains(anyone, y - 1) THEN 'acquired'
        WHEN list_min(anyone) < y THEN 'resumed'
        ELSE 'new' END AS part
    FROM histories
    UNION ALL
    SELECT y + 1, operator_num, boe, CASE
        WHEN list_contains(own, y + 1) THEN 'kept_before'
        WHEN list_contains(anyone, y + 1) THEN 'divested'
        ELSE 'stopped' END
    FROM histories
)
SELECT
    report_year, operator_num,
    sum(if(part = 'kept_before', boe, 0)) AS kept_before_boe,
    sum(if(part = 'divested', boe, 0)) AS divested_boe,
    sum(if(part = 'stopped', boe, 0)) AS stopped_boe,
    sum(if(part = 'kept', boe, 0)) AS kept_boe,
    sum(if(part = 'acquired', boe, 0)) AS acquired_boe,
    sum(if(part = 'resumed', boe, 0)) AS resumed_boe,
    sum(if(part = 'new', boe, 0)) AS new_boe
FROM parts
WHERE report_year IN (SELECT y FROM held) AND report_year - 1 IN (SELECT y FROM held)
GROUP BY ALL
