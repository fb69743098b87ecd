WITH cells AS (
    SELECT api_num, floor(lat * 8) / 8 AS cell_lat, floor(long * 8) / 8 AS cell_long
    FROM $well_directory
    WHERE lat BETWEEN 36 AND 42 AND long BETWEEN -110 AND -101
)
SELECT report_year, cell_lat, cell_long, count(*) AS wells, sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod,
       sum(flared_vented) AS flared_vented
FROM $production_summary
LEFT JOIN cells USING (api_num)
GROUP BY ALL
