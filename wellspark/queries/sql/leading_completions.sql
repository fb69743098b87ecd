-- The row that speaks for each well in each snapshot.
SELECT *
FROM $clean_completions
WHERE api_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY api_num, report_year
    ORDER BY first_prod_date, well_bore_status, facility_num, county, lat, long, gas_type, well_name, facility_name
) = 1
