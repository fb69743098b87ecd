SELECT report_year, api_num, name, operator_num, prod_days, gas_btu_sales, gas_sales, gas_shrinkage,
       gas_used_on_lease, flared_vented, oil_adjustment, oil_gravity, oil_sales, gas_prod, oil_prod, water_prod
FROM $padded_filings
