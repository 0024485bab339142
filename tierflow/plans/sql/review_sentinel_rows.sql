SELECT App AS app, Translated_Review AS translated_review, Sentiment AS sentiment,
       Sentiment_Polarity AS sentiment_polarity, Sentiment_Subjectivity AS sentiment_subjectivity
FROM app_reviews
WHERE 'nan' IN (Translated_Review, Sentiment, Sentiment_Polarity, Sentiment_Subjectivity)
