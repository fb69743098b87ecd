WITH keyed AS (
    SELECT
        *,
        regexp_replace(trim(api_num, ' '), '^05([0-9]{3})([0-9]{5,})([0-9]{2})$$', '05-\1-\2-\3') AS bare,
        CASE WHEN regexp_full_match(bare, '05(-[0-9]+){3}')
             THEN format('05-{:0>3}-{:0>5}-{:0>2}', split_part(bare, '-', 2), split_part(bare, '-', 3), split_part(bare, '-', 4))
             ELSE api_num END AS new_key
    FROM completions
), fixed AS (
    SELECT
        *,
        CASE WHEN long BETWEEN 36 AND 42 AND abs(lat) BETWEEN 101 AND 110 THEN [long, -abs(lat)]
             WHEN lat BETWEEN 36 AND 42 AND long BETWEEN 101 AND 110 THEN [lat, -long] END AS place,
        CASE WHEN first_prod_date <= DATE '1900-01-01' THEN NULL
             WHEN year(first_prod_date) - report_year BETWEEN 2 AND 101 AND (
                 year(first_prod_date) > (SELECT max(report_year) + 25 FROM completions) OR EXISTS (
                     FROM keyed other
                     WHERE other.new_key = keyed.new_key AND other.first_prod_date > DATE '1900-01-01'
                       AND other.first_prod_date = keyed.first_prod_date - INTERVAL 100 YEAR
                 )
             )
             THEN (first_prod_date - INTERVAL 100 YEAR)::DATE
             ELSE first_prod_date END AS new_date
    FROM keyed
)
SELECT
    * EXCLUDE (bare, new_key, place, new_date) REPLACE (
        new_key AS api_num, coalesce(place[1], lat) AS lat, coalesce(place[2], long) AS long,
        new_date AS first_prod_date
    ),
    concat_ws(
        ',',
        CASE WHEN new_key <> fixed.api_num THEN 'key' END,
        CASE WHEN place IS NOT NULL THEN 'location' END,
        CASE WHEN new_date IS DISTINCT FROM fixed.first_prod_date THEN 'date' END
    ) AS repairs
FROM fixed
