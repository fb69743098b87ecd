SELECT * EXCLUDE (report_year) RENAME (api_num AS api_num_right) FROM $clean_completions WHERE report_year = 2023
