-- uses: silver_apps, silver_reviews
SELECT 'bronze' AS layer, 'apps' AS table_name, (SELECT count(*) FROM app_listings) AS row_count,
       (SELECT count(*) FROM app_listings) >= 1 AS passed
UNION ALL
SELECT 'bronze', 'user_reviews', (SELECT count(*) FROM app_reviews), (SELECT count(*) FROM app_reviews) >= 1
UNION ALL
SELECT 'silver', 'apps', (SELECT count(*) FROM silver_apps),
       (SELECT count(*) FROM silver_apps) >= 1 AND (SELECT count(*) FROM silver_apps) = (SELECT count(*) FROM app_listings)
UNION ALL
SELECT 'silver', 'user_reviews', (SELECT count(*) FROM silver_reviews),
       (SELECT count(*) FROM silver_reviews) >= 1 AND (SELECT count(*) FROM silver_reviews) <= (SELECT count(*) FROM app_reviews)
