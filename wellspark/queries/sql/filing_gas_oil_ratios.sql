-- A zero divisor has no sign here: -0.0 counts as 0.
SELECT report_year, api_num, gas_prod, oil_prod, gas_prod / if(oil_prod = 0, 0, oil_prod) AS gor
FROM $formation_rates
