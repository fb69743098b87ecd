SELECT
    report_year,
    coalesce(prod_days, 0) = 0 AS dropped,
    (api_num IN (SELECT api_num_right FROM $report_snapshot WHERE upper(gas_type) = 'CO2')) IS TRUE AS is_co2,
    count(*) AS wells,
    sum(oil_prod) AS oil_prod,
    sum(gas_prod) AS gas_prod
FROM $production_summary
WHERE report_year BETWEEN 2020 AND 2023
GROUP BY 1, 2, 3
