SELECT DISTINCT 'sentiment' AS column_name, Sentiment AS value_text FROM app_reviews
UNION SELECT DISTINCT 'sentiment_polarity', Sentiment_Polarity FROM app_reviews
