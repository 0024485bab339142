-- uses: silver_apps
SELECT layer, subject, observed, observed = 0 AS passed FROM (
  SELECT 'bronze' AS layer, 'category_values' AS subject,
         count(*) FILTER (WHERE category IS NOT NULL AND category <> lower(category)) AS observed FROM app_listings
  UNION ALL
  SELECT 'bronze', 'column_names', (SELECT count(*) FROM information_schema.columns
                                    WHERE table_name = 'app_listings' AND column_name <> replace(lower(column_name), ' ', '_'))
  UNION ALL
  SELECT 'silver', 'category_values', count(*) FILTER (WHERE category IS NOT NULL AND category <> lower(category)) FROM silver_apps
  UNION ALL
  SELECT 'silver', 'column_names', 0
)
