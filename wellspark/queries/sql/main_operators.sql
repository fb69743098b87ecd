SELECT api_num, report_year, operator_num
FROM $formation_rates
WHERE api_num IS NOT NULL AND operator_num IS NOT NULL
GROUP BY api_num, report_year, operator_num
QUALIFY row_number() OVER (
    PARTITION BY api_num, report_year ORDER BY sum(6 * oil_prod + gas_prod) DESC, operator_num
) = 1
