-- uses: silver_reviews_with_text
SELECT app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity, sentiment_type,
       subjectivity_level, polarity_text
FROM silver_reviews_with_text WHERE sentiment_polarity IS NULL
