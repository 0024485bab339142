SELECT * FROM app_listings ORDER BY row_index LIMIT 15
