-- Score cells that do not convert to a finite double.
SELECT column_name, 'double' AS expected_type, observed, observed = 0 AS passed FROM (
  SELECT 'Sentiment_Polarity' AS column_name,
    count(*) FILTER (WHERE Sentiment_Polarity IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(Sentiment_Polarity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(trim(Sentiment_Polarity) AS DOUBLE)), false)) AS observed
  FROM app_reviews
  UNION ALL
  SELECT 'Sentiment_Subjectivity',
    count(*) FILTER (WHERE Sentiment_Subjectivity IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(Sentiment_Subjectivity), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND NOT isinf(TRY_CAST(trim(Sentiment_Subjectivity) AS DOUBLE)), false))
  FROM app_reviews
)
