WITH totals AS (
    SELECT
        report_year,
        api_num,
        coalesce(sum(COLUMNS('^(gas|oil|water|flared|boe)')), 0),
        first(name ORDER BY operator_num, name) AS name,
        min(operator_num) AS operator_num,
        max(prod_days) AS prod_days
    FROM $formation_rates
    GROUP BY report_year, api_num
)
SELECT * FROM $classified_totals
