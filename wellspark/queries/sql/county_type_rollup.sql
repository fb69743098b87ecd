SELECT report_year, county, well_type, count(*) AS wells, sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod,
       sum(water_prod) AS water_prod, sum(flared_vented) AS flared_vented, sum(boe_prod) AS boe_prod
FROM $county_wells
GROUP BY report_year, CUBE (county, well_type)
