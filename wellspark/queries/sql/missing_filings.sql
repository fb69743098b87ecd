WITH filed AS (
    SELECT api_num, report_year, min(operator_num) AS operator_num FROM $kept_filings GROUP BY ALL
), overdue AS (
    SELECT DISTINCT report_year, api_num
    FROM completions
    ANTI JOIN filed USING (api_num, report_year)
    WHERE api_num IS NOT NULL AND upper(trim(well_bore_status, ' ')) = 'PR'
)
SELECT overdue.*, filed.report_year AS last_filed_year, operator_num AS last_operator_num
FROM overdue
ASOF LEFT JOIN filed ON overdue.api_num = filed.api_num AND overdue.report_year > filed.report_year
