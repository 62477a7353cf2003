SELECT * FROM extract_columns
