SELECT year(first_prod_date)::INT AS vintage, report_year - vintage AS age_years, count(*) AS wells,
       avg(boe_prod) AS mean_boe, median(boe_prod) AS median_boe
FROM $production_summary
JOIN $well_directory USING (api_num)
WHERE isfinite(boe_prod) AND boe_prod > 0 AND first_prod_date > DATE '1900-01-01' AND age_years >= 0
GROUP BY vintage, report_year
