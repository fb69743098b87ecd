WITH filings AS (
    SELECT DISTINCT report_year, surface_api, api_num, name, operator_num, prod_days,
                    COLUMNS('^(gas|oil|water|flared)_')
    FROM $padded_filings
    WHERE api_num IS NOT NULL
), totals AS (
    SELECT
        report_year,
        surface_api,
        count(DISTINCT api_num) AS wellbores,
        coalesce(sum(oil_prod), 0) AS oil_prod,
        coalesce(sum(gas_prod), 0) AS gas_prod,
        coalesce(sum(water_prod), 0) AS water_prod,
        coalesce(sum(oil_prod), 0) + coalesce(sum(gas_prod), 0) / 6 AS boe_prod,
        max(prod_days) AS prod_days
    FROM filings
    GROUP BY ALL
)
SELECT * FROM $classified_totals
