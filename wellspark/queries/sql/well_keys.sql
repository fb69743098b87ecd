SELECT report_year, api_county_code, api_seq_num, sidetrack_num, api_num FROM $padded_filings
