SELECT report_year, api_num, boe_prod, oil_prod, gas_prod, gor, well_type FROM $production_summary
