WITH lines AS (
    SELECT api_num, count(*)::INT AS n_years, min(report_year) AS first_year, max(report_year) AS last_year,
           regr_slope(ln(boe_prod / prod_days), report_year) AS slope,
           regr_intercept(ln(boe_prod / prod_days), report_year) AS intercept
    FROM $production_summary
    WHERE api_num IS NOT NULL AND isfinite(boe_prod) AND boe_prod > 0 AND prod_days > 0
    GROUP BY api_num
    HAVING count(*) >= 4
)
SELECT * EXCLUDE (slope, intercept), exp(intercept + slope * first_year) AS initial_rate,
       exp(slope) AS yearly_factor, exp(intercept + slope * (last_year + 1)) AS next_rate
FROM lines
