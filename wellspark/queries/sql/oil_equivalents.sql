SELECT report_year, api_num, oil_prod, gas_prod, boe_prod FROM $formation_rates
