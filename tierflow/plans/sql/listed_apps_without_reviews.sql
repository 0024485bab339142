-- uses: silver_apps, silver_reviews
SELECT app, count(*) AS listings FROM silver_apps
WHERE app IS NOT NULL AND app NOT IN (SELECT app FROM silver_reviews WHERE app IS NOT NULL)
GROUP BY app
