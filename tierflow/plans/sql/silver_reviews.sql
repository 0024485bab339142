-- Silver reviews: rows with all four review fields present and not the text nan; scores
-- rounded to one decimal half away from zero; polarity and subjectivity labels.
SELECT
  app, translated_review, sentiment, sentiment_polarity, sentiment_subjectivity,
  CASE WHEN sentiment_polarity <= 0 THEN 'bad' WHEN sentiment_polarity <= 0.5 THEN 'neutral'
       WHEN sentiment_polarity <= 1 THEN 'good' ELSE 'unknown' END AS sentiment_type,
  CASE WHEN sentiment_subjectivity <= 0.3 THEN 'low' WHEN sentiment_subjectivity <= 0.7 THEN 'medium'
       WHEN sentiment_subjectivity <= 1 THEN 'high' ELSE 'unknown' END AS subjectivity_level
FROM (
  SELECT
    App AS app,
    Translated_Review AS translated_review,
    Sentiment AS sentiment,
    CASE WHEN regexp_full_match(trim(Sentiment_Polarity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN coalesce(CAST(round(TRY_CAST(trim(Sentiment_Polarity) AS DECIMAL(38, 18)), 1) AS DOUBLE),
                         round(TRY_CAST(trim(Sentiment_Polarity) AS DOUBLE), 1)) + 0.0
         WHEN regexp_full_match(lower(trim(Sentiment_Polarity)), '[+-]?inf(inity)?|nan')
           THEN TRY_CAST(lower(trim(Sentiment_Polarity)) AS DOUBLE) END AS sentiment_polarity,
    CASE WHEN regexp_full_match(trim(Sentiment_Subjectivity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN coalesce(CAST(round(TRY_CAST(trim(Sentiment_Subjectivity) AS DECIMAL(38, 18)), 1) AS DOUBLE),
                         round(TRY_CAST(trim(Sentiment_Subjectivity) AS DOUBLE), 1)) + 0.0
         WHEN regexp_full_match(lower(trim(Sentiment_Subjectivity)), '[+-]?inf(inity)?|nan')
           THEN TRY_CAST(lower(trim(Sentiment_Subjectivity)) AS DOUBLE) END AS sentiment_subjectivity
  FROM app_reviews
  WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan'
    AND Sentiment IS NOT NULL AND Sentiment <> 'nan'
    AND Sentiment_Polarity IS NOT NULL AND Sentiment_Polarity <> 'nan'
    AND Sentiment_Subjectivity IS NOT NULL AND Sentiment_Subjectivity <> 'nan'
)
