-- uses: current_listings, silver_reviews, gold_category_rating, gold_app_sentiment
-- Current listing, category rating and review sentiment of every listed app.
SELECT l.app, l.category, l.rating, l.aproximate_installs, c.avg_rating AS category_rating,
  s.avg_sentiment_polarity, s.avg_sentiment_subjectivity, coalesce(r.n, 0) AS review_rows
FROM current_listings AS l
LEFT JOIN gold_category_rating AS c ON c.category IS NOT DISTINCT FROM l.category
LEFT JOIN gold_app_sentiment AS s ON s.app = l.app
LEFT JOIN (SELECT app, count(*) AS n FROM silver_reviews GROUP BY app) AS r ON r.app = l.app
