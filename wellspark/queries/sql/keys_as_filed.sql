SELECT report_year, api_county_code, api_seq_num, sidetrack_num,
       api_county_code || '-' || api_seq_num || '-' || sidetrack_num AS filed_key
FROM production
