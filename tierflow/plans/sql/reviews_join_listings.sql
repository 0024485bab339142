-- uses: silver_apps, silver_reviews
SELECT r.app, a.category, a.rating, r.translated_review, r.sentiment_polarity, r.sentiment_subjectivity, r.sentiment_type
FROM silver_reviews r JOIN silver_apps a ON r.app = a.app
