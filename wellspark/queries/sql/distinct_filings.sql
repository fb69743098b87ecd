SELECT DISTINCT * FROM $kept_filings
