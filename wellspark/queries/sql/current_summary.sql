WITH reissued AS $current_production
SELECT * FROM (WITH production AS (SELECT * FROM reissued) SELECT * FROM $production_summary)
