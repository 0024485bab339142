SELECT column_name, missing, missing = 0 AS passed FROM (
  SELECT 'App' AS column_name, count(*) FILTER (WHERE App IS NULL) AS missing FROM app_reviews
  UNION ALL SELECT 'Translated_Review', count(*) FILTER (WHERE Translated_Review IS NULL) FROM app_reviews
  UNION ALL SELECT 'Sentiment', count(*) FILTER (WHERE Sentiment IS NULL) FROM app_reviews
  UNION ALL SELECT 'Sentiment_Polarity', count(*) FILTER (WHERE Sentiment_Polarity IS NULL) FROM app_reviews
  UNION ALL SELECT 'Sentiment_Subjectivity', count(*) FILTER (WHERE Sentiment_Subjectivity IS NULL) FROM app_reviews
  UNION ALL SELECT NULL, count(*) FILTER (WHERE App IS NULL OR Translated_Review IS NULL OR Sentiment IS NULL
                                           OR Sentiment_Polarity IS NULL OR Sentiment_Subjectivity IS NULL) FROM app_reviews
)
