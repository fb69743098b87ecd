SELECT * REPLACE (coalesce(gas_type, '') AS gas_type)
FROM (SELECT DISTINCT * EXCLUDE (formation_code) FROM completions)
