WITH RECURSIVE listings AS (
    SELECT DISTINCT facility_num, api_num FROM completions WHERE facility_num IS NOT NULL
), links AS (
    SELECT DISTINCT a.facility_num AS a, b.facility_num AS b FROM listings a JOIN listings b USING (api_num)
), walk AS (
    SELECT facility_num, facility_num AS reached FROM listings
    UNION
    SELECT facility_num, b FROM walk JOIN links ON a = reached
), members AS (
    SELECT facility_num, min(reached) AS site_id FROM walk GROUP BY ALL
), sites AS (
    SELECT site_id, count(DISTINCT facility_num) AS site_numbers, count(DISTINCT api_num) AS site_wells
    FROM members
    JOIN listings USING (facility_num)
    GROUP BY ALL
)
SELECT * FROM members JOIN sites USING (site_id)
