SELECT * FROM production
