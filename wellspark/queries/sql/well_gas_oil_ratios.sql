SELECT report_year, api_num, gas_prod, oil_prod, gor FROM $production_summary
