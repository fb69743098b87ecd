SELECT * FROM $production_summary WHERE prod_days <> 0
