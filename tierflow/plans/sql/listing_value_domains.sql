SELECT DISTINCT 'category_raw' AS column_name, category AS value_text FROM app_listings
UNION SELECT DISTINCT 'category', lower(category) FROM app_listings
UNION SELECT DISTINCT 'price_raw', price FROM app_listings
UNION SELECT DISTINCT 'installs', installs FROM app_listings
UNION SELECT DISTINCT 'aproximate_installs', CAST(CASE WHEN regexp_full_match(replace(replace(installs, '+', ''), ',', ''), '[0-9]+')
    THEN TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS INTEGER) END AS VARCHAR) FROM app_listings
