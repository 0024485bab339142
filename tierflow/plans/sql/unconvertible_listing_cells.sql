-- uses: silver_apps_indexed
-- Raw listing cells that silver typing turns into NULL.
SELECT row_index, column_name, cell_text FROM (
  SELECT row_index, 'rating' AS column_name, raw_rating AS cell_text, raw_rating IS NOT NULL AND rating IS NULL AS lost FROM silver_apps_indexed
  UNION ALL SELECT row_index, 'size', raw_size, raw_size IS NOT NULL AND size IS NULL FROM silver_apps_indexed
  UNION ALL SELECT row_index, 'reviews', raw_reviews, raw_reviews IS NOT NULL AND reviews IS NULL FROM silver_apps_indexed
  UNION ALL SELECT row_index, 'price', raw_price, raw_price IS NOT NULL AND price IS NULL FROM silver_apps_indexed
  UNION ALL SELECT row_index, 'last_updated', raw_last_updated, raw_last_updated IS NOT NULL AND last_updated IS NULL FROM silver_apps_indexed
) WHERE lost
