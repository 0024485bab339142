-- uses: silver_reviews
SELECT sentiment_type, subjectivity_level, count(*) AS reviews FROM silver_reviews GROUP BY ALL
