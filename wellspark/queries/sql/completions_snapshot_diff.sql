WITH years AS (
    SELECT report_year, lag(report_year) OVER (ORDER BY report_year) AS earlier_year
    FROM (SELECT DISTINCT report_year FROM completions)
    QUALIFY earlier_year IS NOT NULL
), value_sets AS (
    SELECT report_year, api_num, list_sort(list(DISTINCT COLUMNS(* EXCLUDE (report_year, api_num))))
    FROM $clean_completions
    WHERE api_num IS NOT NULL
    GROUP BY report_year, api_num
), compared AS (
    SELECT
        report_year,
        api_num,
        CASE WHEN a.lat IS NULL THEN 'added' WHEN b.lat IS NULL THEN 'removed' ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(
            ',',
            CASE WHEN a.county IS DISTINCT FROM b.county THEN 'county' END,
            CASE WHEN a.facility_name IS DISTINCT FROM b.facility_name THEN 'facility_name' END,
            CASE WHEN a.facility_num IS DISTINCT FROM b.facility_num THEN 'facility_num' END,
            CASE WHEN a.first_prod_date IS DISTINCT FROM b.first_prod_date THEN 'first_prod_date' END,
            CASE WHEN a.gas_type IS DISTINCT FROM b.gas_type THEN 'gas_type' END,
            CASE WHEN a.lat IS DISTINCT FROM b.lat THEN 'lat' END,
            CASE WHEN a.long IS DISTINCT FROM b.long THEN 'long' END,
            CASE WHEN a.well_bore_status IS DISTINCT FROM b.well_bore_status THEN 'well_bore_status' END,
            CASE WHEN a.well_name IS DISTINCT FROM b.well_name THEN 'well_name' END
        ) END AS changed_columns
    FROM (
        SELECT years.report_year, v.* EXCLUDE (report_year) FROM value_sets v JOIN years ON v.report_year = earlier_year
    ) a
    FULL JOIN (SELECT * FROM value_sets SEMI JOIN years USING (report_year)) b USING (report_year, api_num)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
