-- Raw listings; where the category was left out, every later cell moves one column right.
SELECT row_index, app,
  CASE WHEN repaired THEN NULL ELSE category END AS category,
  CASE WHEN repaired THEN category ELSE rating END AS rating,
  CASE WHEN repaired THEN rating ELSE reviews END AS reviews,
  CASE WHEN repaired THEN reviews ELSE size END AS size,
  CASE WHEN repaired THEN size ELSE installs END AS installs,
  CASE WHEN repaired THEN installs ELSE type END AS type,
  CASE WHEN repaired THEN type ELSE price END AS price,
  CASE WHEN repaired THEN price ELSE content_rating END AS content_rating,
  CASE WHEN repaired THEN content_rating ELSE genres END AS genres,
  CASE WHEN repaired THEN genres ELSE last_updated END AS last_updated,
  CASE WHEN repaired THEN last_updated ELSE current_ver END AS current_ver,
  CASE WHEN repaired THEN current_ver ELSE android_ver END AS android_ver,
  repaired
FROM (SELECT *, coalesce(installs IN ('Free', 'Paid'), false) AND android_ver IS NULL AS repaired FROM app_listings)
