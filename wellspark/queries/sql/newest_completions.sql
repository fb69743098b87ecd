SELECT * FROM completions WHERE report_year = (SELECT max(report_year) FROM completions)
