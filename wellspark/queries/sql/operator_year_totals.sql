WITH operators AS (
    SELECT report_year, operator_num, count(DISTINCT api_num) AS wells, sum(oil_prod) AS oil_prod,
           sum(gas_prod) AS gas_prod, sum(water_prod) AS water_prod, sum(flared_vented) AS flared_vented,
           sum(boe_prod) AS boe_prod
    FROM $formation_rates
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN gas_prod > 0 THEN flared_vented / gas_prod END AS flare_share,
    CASE WHEN sum(boe_prod) OVER whole_year > 0 THEN boe_prod / sum(boe_prod) OVER whole_year END AS boe_share,
    rank() OVER (whole_year ORDER BY 6 * oil_prod + gas_prod DESC)::INT AS boe_rank
FROM operators
WINDOW whole_year AS (PARTITION BY report_year)
