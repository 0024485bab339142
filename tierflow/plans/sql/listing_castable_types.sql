-- Raw listing cells that do not convert to their silver type (or convert to NaN or infinity).
SELECT column_name, expected_type, observed, observed = 0 AS passed FROM (
  SELECT 'rating' AS column_name, 'double' AS expected_type,
    count(*) FILTER (WHERE rating IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(rating), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(trim(rating) AS DOUBLE)), false)) AS observed FROM app_listings
  UNION ALL
  SELECT 'size', 'double',
    count(*) FILTER (WHERE size IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(size), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(trim(size) AS DOUBLE)), false)) FROM app_listings
  UNION ALL
  SELECT 'price', 'double',
    count(*) FILTER (WHERE price IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE)), false)) FROM app_listings
  UNION ALL
  SELECT 'reviews', 'int',
    count(*) FILTER (WHERE reviews IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(reviews), '[+-]?[0-9]+') AND TRY_CAST(trim(reviews) AS INTEGER) IS NOT NULL, false)) FROM app_listings
  UNION ALL
  SELECT 'last_updated', 'date',
    count(*) FILTER (WHERE last_updated IS NOT NULL AND NOT coalesce(
      regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
      AND TRY_STRPTIME(last_updated, '%B %d, %Y') IS NOT NULL, false)) FROM app_listings
)
