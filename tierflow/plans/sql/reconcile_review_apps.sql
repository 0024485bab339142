-- uses: silver_apps, silver_reviews
-- Reviewed apps without a listing; a candidate differs by case or outer spaces only.
SELECT r.app, r.reviews, count(l.app) AS candidates,
  CASE WHEN count(l.app) = 1 THEN min(l.app) END AS listed_app
FROM (SELECT app, count(*) AS reviews FROM silver_reviews WHERE app IS NOT NULL GROUP BY app) AS r
LEFT JOIN (SELECT DISTINCT app FROM silver_apps WHERE app IS NOT NULL) AS l
  ON trim(lower(l.app), ' ') = trim(lower(r.app), ' ')
WHERE r.app NOT IN (SELECT app FROM silver_apps WHERE app IS NOT NULL)
GROUP BY r.app, r.reviews
