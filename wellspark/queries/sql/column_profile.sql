WITH cells AS (
    SELECT 'production' AS table_name, *
    FROM (
        SELECT report_year,
               {'text': COLUMNS(* EXCLUDE (report_year))::VARCHAR, 'type': typeof(COLUMNS(* EXCLUDE (report_year)))}
        FROM production
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_year))))
    UNION ALL
    SELECT 'completions', *
    FROM (
        SELECT report_year,
               {'text': COLUMNS(* EXCLUDE (report_year))::VARCHAR, 'type': typeof(COLUMNS(* EXCLUDE (report_year)))}
        FROM completions
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (report_year))))
)
SELECT
    table_name,
    report_year,
    column_name,
    count(*) AS n_rows,
    count(*) - count(cell.text) AS n_null,
    count(DISTINCT CASE WHEN number = 0 THEN '0' ELSE cell.text END) AS n_distinct,
    min(number) FILTER (NOT isnan(number)) AS min_value,
    max(number) FILTER (NOT isnan(number)) AS max_value
FROM (SELECT *, CASE WHEN cell.type NOT IN ('VARCHAR', 'DATE') THEN cell.text::DOUBLE END AS number FROM cells)
GROUP BY ALL
