WITH flaring AS (
    SELECT * FROM $production_summary WHERE api_num IS NOT NULL AND flared_vented <> 0
), totals AS (
    SELECT *, oil_prod + gas_prod / 6 AS boe_prod
    FROM (
        SELECT report_year, api_num, oil_prod, unnest(['added', 'removed']) AS scenario,
               unnest([gas_prod + flared_vented, gas_prod - flared_vented]) AS gas_prod
        FROM flaring
    )
), scenarios AS $classified_totals
SELECT report_year, api_num, flaring.gor, flaring.well_type,
       a.gor AS gor_added, a.well_type AS type_added, r.gor AS gor_removed, r.well_type AS type_removed
FROM flaring
JOIN (SELECT * FROM scenarios WHERE scenario = 'added') a USING (report_year, api_num)
JOIN (SELECT * FROM scenarios WHERE scenario = 'removed') r USING (report_year, api_num)
