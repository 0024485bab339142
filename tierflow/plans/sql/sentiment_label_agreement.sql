-- uses: silver_reviews
SELECT sentiment, sentiment_type, count(*) AS reviews FROM silver_reviews GROUP BY ALL
