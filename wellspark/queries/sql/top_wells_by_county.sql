SELECT
    report_year,
    county,
    row_number() OVER (whole_county ORDER BY 6 * oil_prod + gas_prod DESC, api_num)::INT AS place,
    api_num,
    well_type,
    boe_prod,
    boe_prod / sum(boe_prod) OVER whole_county AS county_share
FROM $county_wells
WHERE api_num IS NOT NULL AND isfinite(boe_prod) AND boe_prod > 0
WINDOW whole_county AS (PARTITION BY report_year, county)
QUALIFY place <= 10
