WITH filings AS (
    SELECT DISTINCT report_year, formation, api_num, name, operator_num, prod_days,
                    COLUMNS('^(gas|oil|water|flared)_')
    FROM $padded_filings
)
SELECT
    report_year,
    formation,
    count(DISTINCT api_num) AS wells,
    coalesce(sum(oil_prod), 0) AS oil_prod,
    coalesce(sum(gas_prod), 0) AS gas_prod,
    coalesce(sum(water_prod), 0) AS water_prod,
    sum(oil_gravity * oil_sales) FILTER (oil_gravity > 0 AND oil_sales > 0)
        / sum(oil_sales) FILTER (oil_gravity > 0 AND oil_sales > 0) AS mean_gravity,
    sum(gas_btu_sales * gas_sales) FILTER (gas_btu_sales > 0 AND gas_sales > 0)
        / sum(gas_sales) FILTER (gas_btu_sales > 0 AND gas_sales > 0) AS mean_btu
FROM filings
GROUP BY ALL
