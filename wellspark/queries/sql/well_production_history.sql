WITH wells AS (SELECT * FROM $production_summary WHERE api_num IS NOT NULL)
SELECT
    w.api_num,
    w.report_year,
    w.boe_prod,
    p.boe_prod AS previous_boe,
    CASE WHEN p.boe_prod > 0 THEN w.boe_prod / p.boe_prod END AS boe_ratio,
    sum(w.oil_prod) OVER so_far AS cum_oil,
    sum(w.gas_prod) OVER so_far AS cum_gas,
    max(w.boe_prod) OVER so_far AS peak_boe
FROM wells w
LEFT JOIN wells p ON p.api_num = w.api_num AND p.report_year = w.report_year - 1
WINDOW so_far AS (PARTITION BY w.api_num ORDER BY w.report_year)
