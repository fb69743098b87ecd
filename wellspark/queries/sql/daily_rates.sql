SELECT report_year, api_num, boe_prod, prod_days, boed FROM $formation_rates
