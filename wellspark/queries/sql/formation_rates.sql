SELECT *, oil_prod + gas_prod / 6 AS boe_prod, boe_prod / prod_days AS boed FROM $filled_filings
