WITH issues AS (
    SELECT * FROM production_reissues UNION ALL BY NAME SELECT * FROM production
), filings AS (
    WITH production AS (SELECT * FROM issues)
    SELECT DISTINCT report_year, issued_at, api_num, name, operator_num, prod_days,
                    COLUMNS('^(gas|oil|water|flared)_')
    FROM $padded_filings
), issue_totals AS (
    SELECT report_year, issued_at, count(DISTINCT [api_num]) AS n_rows,
           coalesce(sum(oil_prod), 0) AS oil_prod, coalesce(sum(gas_prod), 0) AS gas_prod
    FROM filings
    GROUP BY ALL
), versions AS (
    SELECT moment, row_number() OVER (ORDER BY moment NULLS FIRST)::INT AS version_no
    FROM (SELECT issued_at AS moment FROM production_reissues UNION SELECT NULL)
)
SELECT version_no, issue_totals.*, oil_prod + gas_prod / 6 AS boe_prod
FROM versions
JOIN issue_totals ON issued_at IS NULL OR issued_at <= moment
QUALIFY row_number() OVER (PARTITION BY version_no, report_year ORDER BY issued_at DESC NULLS LAST) = 1
