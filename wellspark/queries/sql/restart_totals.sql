SELECT phase, report_year, version_no, count(*) AS n_rows,
       sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod, sum(boe_prod) AS boe_prod
FROM (
    SELECT 'stopped' AS phase, 1 AS version_no, * FROM $production_summary
    UNION ALL
    SELECT unnest(['restarted', 'repeated']), 2, * FROM $current_summary
)
GROUP BY ALL
