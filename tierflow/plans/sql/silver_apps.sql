-- Silver apps: typed and standardised listings, one row per listing row.
SELECT
  app,
  lower(category) AS category,
  CASE WHEN regexp_full_match(trim(rating), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(rating) AS DOUBLE)
       WHEN regexp_full_match(lower(trim(rating)), '[+-]?inf(inity)?|nan') THEN TRY_CAST(lower(trim(rating)) AS DOUBLE) END AS rating,
  CASE WHEN regexp_full_match(trim(reviews), '[+-]?[0-9]+') THEN TRY_CAST(trim(reviews) AS INTEGER) END AS reviews,
  CASE WHEN regexp_full_match(trim(size), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(size) AS DOUBLE)
       WHEN regexp_full_match(lower(trim(size)), '[+-]?inf(inity)?|nan') THEN TRY_CAST(lower(trim(size)) AS DOUBLE) END AS size,
  installs,
  type,
  CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE)
       WHEN regexp_full_match(lower(trim(replace(replace(price, '$', ''), ',', ''))), '[+-]?inf(inity)?|nan')
         THEN TRY_CAST(lower(trim(replace(replace(price, '$', ''), ',', ''))) AS DOUBLE) END AS price,
  content_rating,
  genres,
  current_ver,
  android_ver,
  CASE WHEN regexp_full_match(replace(replace(installs, '+', ''), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(replace(installs, '+', ''), ',', '') AS INTEGER) END AS aproximate_installs,
  CASE WHEN regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
       THEN CAST(TRY_STRPTIME(last_updated, '%B %d, %Y') AS DATE) END AS last_updated
FROM app_listings
