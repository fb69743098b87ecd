WITH wells AS (
    SELECT * FROM $production_summary WHERE api_num IS NOT NULL
), idle AS (
    SELECT *, report_year - row_number() OVER (PARTITION BY api_num ORDER BY report_year) AS spell
    FROM wells
    WHERE well_type = 'Inactive'
), spells AS (
    SELECT api_num, min(report_year) AS from_year, max(report_year) AS to_year, count(*)::INT AS n_years
    FROM idle
    GROUP BY api_num, spell
)
SELECT
    spells.*,
    (
        SELECT min(report_year) FROM wells
        WHERE wells.api_num = spells.api_num AND report_year > to_year AND well_type <> 'Inactive'
    ) AS resumed_year,
    well_bore_status
FROM spells
LEFT JOIN $well_directory d ON d.api_num = spells.api_num
