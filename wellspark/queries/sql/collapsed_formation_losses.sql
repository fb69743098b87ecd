WITH collapsed AS (
    SELECT report_year, api_num, name, operator_num, prod_days, COLUMNS('^(gas|oil|water|flared)_'),
           count(DISTINCT formation) - 1 AS lost
    FROM $padded_filings
    GROUP BY ALL
)
SELECT
    report_year,
    api_num,
    sum(lost)::BIGINT AS lost_rows,
    sum(lost * coalesce(oil_prod, 0)) AS lost_oil,
    sum(lost * coalesce(gas_prod, 0)) AS lost_gas,
    lost_oil + lost_gas / 6 AS lost_boe
FROM collapsed
WHERE lost > 0 AND api_num IS NOT NULL
GROUP BY report_year, api_num
