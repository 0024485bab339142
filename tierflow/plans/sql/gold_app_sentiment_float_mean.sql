-- uses: silver_apps, silver_reviews
-- Inner join with repeated listings, floating-point mean, rounded to two decimals.
SELECT r.app,
  round(avg(r.sentiment_polarity), 2) + 0.0 AS avg_sentiment_polarity,
  round(avg(r.sentiment_subjectivity), 2) + 0.0 AS avg_sentiment_subjectivity
FROM silver_reviews r JOIN silver_apps a ON r.app = a.app
GROUP BY r.app
