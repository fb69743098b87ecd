SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN regexp_full_match(api_num, '05-[0-9]{3,}-[0-9]{5,}-[0-9]{2,}') IS NOT TRUE THEN 'bad_key' END,
        CASE WHEN (lat BETWEEN 36 AND 42 AND long BETWEEN -110 AND -101) IS NOT TRUE THEN 'bad_location' END,
        CASE WHEN first_prod_date <= DATE '1900-01-01' OR year(first_prod_date) > report_year + 1
             THEN 'bad_date' END
    ) AS reasons
FROM completions
WHERE reasons <> ''
