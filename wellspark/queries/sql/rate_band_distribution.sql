WITH banded AS (
    SELECT
        *,
        oil_prod + gas_prod / 6 AS output,
        CASE WHEN output <= 0 THEN 'not_producing'
             WHEN coalesce(prod_days, 0) <= 0 THEN 'no_days'
             WHEN output / prod_days <= 1 THEN 'up_to_1'
             WHEN output / prod_days <= 15 THEN 'up_to_15'
             WHEN output / prod_days <= 100 THEN 'up_to_100'
             ELSE 'above_100' END AS band
    FROM $production_summary
    WHERE api_num IS NOT NULL
)
SELECT report_year, well_type, band, count(*) AS wells, sum(boe_prod) AS boe_prod,
       sum(flared_vented) AS flared_vented, count(*) / sum(count(*)) OVER (PARTITION BY report_year) AS well_share
FROM banded
GROUP BY report_year, well_type, band
