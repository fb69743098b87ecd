SELECT
    *,
    CASE WHEN length(api_county_code) >= 3 THEN api_county_code
         WHEN api_county_code LIKE '-%' THEN '-' || lpad(api_county_code[2:], 2, '0')
         ELSE lpad(api_county_code, 3, '0') END AS padded_api_county_code,
    CASE WHEN length(api_seq_num) >= 5 THEN api_seq_num
         WHEN api_seq_num LIKE '-%' THEN '-' || lpad(api_seq_num[2:], 4, '0')
         ELSE lpad(api_seq_num, 5, '0') END AS padded_api_seq_num,
    CASE WHEN length(sidetrack_num) >= 2 THEN sidetrack_num
         WHEN sidetrack_num = '-' THEN '-0'
         ELSE lpad(sidetrack_num, 2, '0') END AS padded_sidetrack_num,
    '05-' || padded_api_county_code || '-' || padded_api_seq_num AS surface_api,
    surface_api || '-' || padded_sidetrack_num AS api_num,
    upper(trim(formation_code, ' ')) AS formation
FROM production
