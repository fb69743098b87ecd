SELECT * FROM production_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY report_year)
