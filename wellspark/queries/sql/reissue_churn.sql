WITH filings AS (
    SELECT report_year, issued_at, row(*COLUMNS(* EXCLUDE (report_year, issued_at))) AS filing
    FROM (SELECT * FROM production_reissues UNION ALL BY NAME SELECT * FROM production)
), issues AS (
    SELECT *, lag(issued_at) OVER (PARTITION BY report_year ORDER BY issued_at) AS replaces
    FROM (SELECT DISTINCT report_year, issued_at FROM production_reissues)
), copies AS (
    SELECT i.report_year, i.issued_at, replaces,
           count(*) FILTER (f.issued_at = i.issued_at) AS now, count(*) - now AS before
    FROM issues i
    JOIN filings f
        ON f.report_year = i.report_year AND (f.issued_at = i.issued_at OR f.issued_at IS NOT DISTINCT FROM replaces)
    GROUP BY i.report_year, i.issued_at, replaces, filing
)
SELECT report_year, issued_at, sum(least(now, before))::BIGINT AS kept_rows,
       sum(greatest(now - before, 0))::BIGINT AS added_rows, sum(greatest(before - now, 0))::BIGINT AS withdrawn_rows
FROM copies
GROUP BY ALL
