SELECT app, sum(n) AS listings, count(*) AS versions FROM (
  SELECT app, category, rating, reviews, size, installs, type, price, content_rating, genres,
         last_updated, current_ver, android_ver, count(*) AS n
  FROM app_listings WHERE app IS NOT NULL GROUP BY ALL
) GROUP BY app HAVING count(*) >= 2
