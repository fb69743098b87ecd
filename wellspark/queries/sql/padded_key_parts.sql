SELECT report_year, api_county_code, api_seq_num, sidetrack_num,
       padded_api_county_code, padded_api_seq_num, padded_sidetrack_num
FROM $padded_filings
