SELECT * FROM production WHERE report_year BETWEEN 2020 AND 2023
