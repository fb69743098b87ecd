SELECT
    report_year,
    operator_num,
    count(*) AS n_filings,
    count(*) FILTER (100 * abs(gas_prod - accounted) > abs(gas_prod)) AS n_unbalanced,
    sum(gas_prod) AS gas_prod,
    sum(accounted) AS accounted_gas,
    sum(abs(gas_prod - accounted)) AS absolute_gap
FROM (SELECT *, gas_sales + gas_shrinkage + gas_used_on_lease + flared_vented AS accounted FROM $formation_rates)
GROUP BY ALL
