WITH pluggings AS (
    SELECT api_num, min(report_year) AS plugging_year
    FROM completions WHERE upper(trim(well_bore_status, ' ')) = 'PA' GROUP BY api_num
), ages AS (
    SELECT
        (report_year - year(first_prod_date))::INT AS age_years,
        count(*) AS at_risk,
        count(*) FILTER (report_year = plugging_year) AS plugged
    FROM (SELECT DISTINCT api_num, report_year FROM completions)
    JOIN $well_directory USING (api_num)
    LEFT JOIN pluggings USING (api_num)
    WHERE first_prod_date > DATE '1900-01-01' AND age_years >= 0
      AND report_year > first_year AND report_year <= coalesce(plugging_year, report_year)
    GROUP BY age_years
)
SELECT *, product(1 - plugged / at_risk) OVER (ORDER BY age_years) AS survival FROM ages
