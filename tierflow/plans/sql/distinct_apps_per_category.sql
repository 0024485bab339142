-- uses: silver_apps
-- Exact number of distinct non-NULL apps per category (the estimate's target).
SELECT category, count(DISTINCT app) AS distinct_apps FROM silver_apps GROUP BY category
