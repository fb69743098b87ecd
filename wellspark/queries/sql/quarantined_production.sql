SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN (regexp_full_match(api_county_code, '[0-9]+')
                   AND regexp_full_match(api_seq_num, '[0-9]+')
                   AND regexp_full_match(sidetrack_num, '[0-9]+')) IS NOT TRUE THEN 'bad_key' END,
        CASE WHEN operator_num IS NULL THEN 'no_operator' END,
        CASE WHEN prod_days NOT BETWEEN 0 AND dayofyear(make_date(report_year, 12, 31)) THEN 'bad_days' END,
        CASE WHEN coalesce(prod_days, 0) = 0 AND (coalesce(oil_prod, 0) <> 0 OR coalesce(gas_prod, 0) <> 0)
             THEN 'volume_without_days' END,
        CASE WHEN least(oil_prod, gas_prod, water_prod) < 0 THEN 'negative_volume' END
    ) AS reasons
FROM production
WHERE reasons <> ''
