-- uses: silver_apps, silver_reviews
-- Words of bad reviews per category; a review counts once per word and category.
SELECT category, word, bad_reviews, reviews, bad_reviews / reviews AS bad_share
FROM (
  SELECT c.category, w.word, count(*) FILTER (w.sentiment_type = 'bad') AS bad_reviews, count(*) AS reviews
  FROM (SELECT app, sentiment_type, unnest(list_distinct(regexp_extract_all(lower(translated_review), '\p{L}+'))) AS word
        FROM silver_reviews) AS w
  JOIN (SELECT DISTINCT app, category FROM silver_apps) AS c ON c.app = w.app
  GROUP BY c.category, w.word
) WHERE bad_reviews > 0
