-- uses: silver_apps_indexed
-- One row per app and update date, valid until the app's next date.
SELECT app, last_updated AS valid_from,
  lead(last_updated) OVER (PARTITION BY app ORDER BY last_updated) AS valid_to,
  category, rating, reviews, price
FROM (
  SELECT *, row_number() OVER (PARTITION BY app, last_updated ORDER BY reviews DESC NULLS LAST, row_index DESC) AS pick
  FROM silver_apps_indexed WHERE app IS NOT NULL AND last_updated IS NOT NULL
) WHERE pick = 1
