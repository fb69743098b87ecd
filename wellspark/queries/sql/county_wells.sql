SELECT s.*, coalesce(nullif(upper(trim(d.county, ' ')), ''), 'UNKNOWN') AS county
FROM $production_summary s
LEFT JOIN $well_directory d ON s.api_num = d.api_num
