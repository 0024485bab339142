-- uses: silver_reviews
-- Apps holding at least 1% of the silver reviews, with their exact review counts.
SELECT app, count(*) AS reviews
FROM silver_reviews
WHERE app IS NOT NULL
GROUP BY app
HAVING count(*) >= 0.01 * (SELECT count(*) FROM silver_reviews)
