SELECT app, count(*) AS listings FROM app_listings WHERE app IS NOT NULL GROUP BY app HAVING count(*) > 1
