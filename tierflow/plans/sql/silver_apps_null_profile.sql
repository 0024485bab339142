-- uses: silver_apps
SELECT column_name, nulls, CAST(nulls AS DOUBLE) / n AS null_fraction FROM (
  SELECT 'app' AS column_name, count(*) FILTER (WHERE app IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'rating' AS column_name, count(*) FILTER (WHERE rating IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'reviews' AS column_name, count(*) FILTER (WHERE reviews IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'size' AS column_name, count(*) FILTER (WHERE size IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'installs' AS column_name, count(*) FILTER (WHERE installs IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'type' AS column_name, count(*) FILTER (WHERE type IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'price' AS column_name, count(*) FILTER (WHERE price IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'content_rating' AS column_name, count(*) FILTER (WHERE content_rating IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'current_ver' AS column_name, count(*) FILTER (WHERE current_ver IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'android_ver' AS column_name, count(*) FILTER (WHERE android_ver IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'aproximate_installs' AS column_name, count(*) FILTER (WHERE aproximate_installs IS NULL) AS nulls, count(*) AS n FROM silver_apps
  UNION ALL SELECT 'last_updated' AS column_name, count(*) FILTER (WHERE last_updated IS NULL) AS nulls, count(*) AS n FROM silver_apps
)
