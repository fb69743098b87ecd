WITH reissued_production AS $current_production, reissued_completions AS $current_completions
SELECT * FROM (
    WITH production AS (SELECT * EXCLUDE (issued_at) FROM reissued_production),
         completions AS (SELECT * EXCLUDE (issued_at) FROM reissued_completions)
    SELECT * FROM $annual_well_report
)
