WITH production AS $newest_production_reissues
SELECT report_year, operator_num, issued_at, count(*) AS n_filings,
       sum(oil_prod) AS oil_prod, sum(gas_prod) AS gas_prod, sum(boe_prod) AS boe_prod
FROM $formation_rates
JOIN (SELECT DISTINCT report_year, issued_at FROM production) USING (report_year)
GROUP BY ALL
