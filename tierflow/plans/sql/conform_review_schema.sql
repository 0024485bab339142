-- Raw reviews typed by the review contract, with the score columns that did not convert.
SELECT App, Translated_Review, Sentiment, Sentiment_Polarity, Sentiment_Subjectivity,
  concat_ws(',', CASE WHEN raw_p IS NOT NULL AND Sentiment_Polarity IS NULL THEN 'Sentiment_Polarity' END,
                 CASE WHEN raw_s IS NOT NULL AND Sentiment_Subjectivity IS NULL THEN 'Sentiment_Subjectivity' END) AS violations
FROM (
  SELECT App, Translated_Review, Sentiment,
    Sentiment_Polarity AS raw_p, Sentiment_Subjectivity AS raw_s,
    CASE WHEN regexp_full_match(trim(Sentiment_Polarity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Sentiment_Polarity) AS DOUBLE)
         WHEN regexp_full_match(lower(trim(Sentiment_Polarity)), '[+-]?inf(inity)?|nan') THEN TRY_CAST(lower(trim(Sentiment_Polarity)) AS DOUBLE) END AS Sentiment_Polarity,
    CASE WHEN regexp_full_match(trim(Sentiment_Subjectivity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(Sentiment_Subjectivity) AS DOUBLE)
         WHEN regexp_full_match(lower(trim(Sentiment_Subjectivity)), '[+-]?inf(inity)?|nan') THEN TRY_CAST(lower(trim(Sentiment_Subjectivity)) AS DOUBLE) END AS Sentiment_Subjectivity
  FROM app_reviews
)
