SELECT * FROM $newest_production_reissues
UNION ALL BY NAME
SELECT * FROM production WHERE report_year NOT IN (SELECT report_year FROM production_reissues)
