SELECT api_num, report_year, gas_prod / prod_days AS gas_rate, median(gas_rate) OVER well AS median_rate
FROM $production_summary
WHERE api_num IS NOT NULL AND isfinite(gas_prod) AND gas_prod > 0 AND prod_days > 0
WINDOW well AS (PARTITION BY api_num)
QUALIFY count(*) OVER well >= 5 AND gas_rate > 20 * median_rate
