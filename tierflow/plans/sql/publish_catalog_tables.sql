-- uses: silver_apps, silver_reviews
SELECT 'silver_apps' AS table_name, count(*) AS row_count FROM silver_apps
UNION ALL SELECT 'silver_user_reviews', count(*) FROM silver_reviews
UNION ALL SELECT 'gold_category_rating', count(DISTINCT coalesce(category, '') || CASE WHEN category IS NULL THEN 'n' ELSE 'v' END) FROM silver_apps
UNION ALL SELECT 'gold_app_polarity_subjectivity', count(DISTINCT app) FROM silver_reviews
  WHERE app IN (SELECT app FROM silver_apps WHERE app IS NOT NULL)
