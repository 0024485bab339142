SELECT row_index, last_updated AS last_updated_text FROM app_listings
WHERE last_updated IS NOT NULL AND NOT coalesce(
  regexp_full_match(last_updated, '(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{1,2}, [0-9]{4}')
  AND TRY_STRPTIME(last_updated, '%B %d, %Y') IS NOT NULL, false)
