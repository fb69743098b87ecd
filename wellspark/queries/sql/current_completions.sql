(SELECT * FROM completion_reissues QUALIFY issued_at = max(issued_at) OVER (PARTITION BY report_year))
UNION ALL BY NAME
SELECT * FROM completions WHERE report_year NOT IN (SELECT report_year FROM completion_reissues)
