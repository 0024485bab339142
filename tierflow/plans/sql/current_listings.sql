-- uses: silver_apps_indexed
-- The current row per listed app: most reviews, then latest update date, then last export row.
SELECT app, category, rating, reviews, size, installs, type, price, content_rating, genres,
       current_ver, android_ver, aproximate_installs, last_updated, listings
FROM (
  SELECT *, count(*) OVER (PARTITION BY app) AS listings,
         row_number() OVER (PARTITION BY app ORDER BY reviews DESC NULLS LAST, last_updated DESC NULLS LAST,
                                                 row_index DESC) AS pick
  FROM silver_apps_indexed WHERE app IS NOT NULL
) WHERE pick = 1
