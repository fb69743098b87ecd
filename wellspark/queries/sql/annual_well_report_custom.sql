WITH kept AS (
    SELECT DISTINCT report_year, api_num, name, operator_num, prod_days, formation_code,
                    flared_vented, gas_prod, oil_prod
    FROM $padded_filings
    WHERE report_year IN (2016, 2019, 2021)
), totals AS (
    SELECT
        report_year,
        api_num,
        coalesce(sum(COLUMNS(['flared_vented', 'gas_prod', 'oil_prod'])), 0),
        sum(boe) AS boe_prod,
        coalesce(sum(boe / prod_days), 0) AS boed,
        first(name ORDER BY operator_num, name) AS name,
        min(operator_num) AS operator_num,
        max(prod_days) AS prod_days
    FROM (SELECT *, coalesce(oil_prod, 0) + coalesce(gas_prod, 0) / 6 AS boe FROM kept)
    GROUP BY report_year, api_num
)
SELECT *
FROM $classified_totals
LEFT JOIN (SELECT DISTINCT api_num AS api_num_right, county, gas_type FROM completions WHERE report_year = 2021)
    ON api_num = api_num_right
WHERE prod_days <> 0
