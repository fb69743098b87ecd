WITH totals AS (
    SELECT report_year, facility_num, count(*) AS wells, count(*) FILTER (well_type <> 'Inactive') AS active_wells,
           sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod, sum(water_prod) AS water_prod,
           sum(flared_vented) AS flared_vented, sum(oil_prod) + sum(gas_prod) / 6 AS boe_prod
    FROM $production_summary
    LEFT JOIN $well_directory USING (api_num)
    GROUP BY ALL
)
SELECT * RENAME (well_type AS facility_type) FROM $classified_totals
