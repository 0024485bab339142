SELECT * FROM (
  SELECT App AS app, nullif(Translated_Review, 'nan') AS translated_review, nullif(Sentiment, 'nan') AS sentiment,
         nullif(Sentiment_Polarity, 'nan') AS sentiment_polarity, nullif(Sentiment_Subjectivity, 'nan') AS sentiment_subjectivity
  FROM app_reviews
) WHERE translated_review IS NULL OR sentiment IS NULL OR sentiment_polarity IS NULL OR sentiment_subjectivity IS NULL
