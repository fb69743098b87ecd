WITH filings AS (
    SELECT operator_num, report_year, api_num, nullif(upper(trim(name, ' ')), '') AS spelling
    FROM $formation_rates
    WHERE operator_num IS NOT NULL
), current_names AS (
    SELECT operator_num, spelling AS name
    FROM filings
    WHERE spelling IS NOT NULL
    GROUP BY operator_num, report_year, spelling
    QUALIFY row_number() OVER (PARTITION BY operator_num ORDER BY report_year DESC, count(*) DESC, spelling) = 1
)
SELECT operator_num, name, count(DISTINCT spelling) AS n_names, min(report_year) AS first_year,
       max(report_year) AS last_year, count(DISTINCT api_num) AS wells
FROM filings
LEFT JOIN current_names USING (operator_num)
GROUP BY ALL
