-- uses: silver_reviews
SELECT app, count(*) AS reviews, count(sentiment_polarity) AS with_polarity FROM silver_reviews GROUP BY app
