SELECT
    coalesce(o.report_year, n.report_year) AS report_year,
    coalesce(o.api_num, n.api_num) AS api_num,
    CASE WHEN o.report_year IS NULL THEN 'insert'
         WHEN n.report_year IS NULL THEN 'delete'
         WHEN o.oil_prod <> n.oil_prod AND abs(o.oil_prod - n.oil_prod) > 1e-6
           OR o.gas_prod <> n.gas_prod AND abs(o.gas_prod - n.gas_prod) > 1e-6
           OR o.water_prod <> n.water_prod AND abs(o.water_prod - n.water_prod) > 1e-6
           OR o.prod_days IS DISTINCT FROM n.prod_days
           OR o.well_type <> n.well_type THEN 'update' END AS change,
    o.oil_prod AS old_oil_prod, n.oil_prod AS new_oil_prod,
    o.gas_prod AS old_gas_prod, n.gas_prod AS new_gas_prod,
    o.water_prod AS old_water_prod, n.water_prod AS new_water_prod,
    o.prod_days AS old_prod_days, n.prod_days AS new_prod_days,
    o.well_type AS old_well_type, n.well_type AS new_well_type
FROM $production_summary o
FULL JOIN $current_summary n ON o.report_year = n.report_year AND o.api_num IS NOT DISTINCT FROM n.api_num
WHERE change IS NOT NULL
