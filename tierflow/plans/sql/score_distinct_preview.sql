-- uses: silver_reviews
SELECT column_name, score, CAST(ordinal AS INTEGER) AS ordinal FROM (
  SELECT 'sentiment_polarity' AS column_name, score, row_number() OVER (ORDER BY score ASC NULLS LAST) AS ordinal
  FROM (SELECT DISTINCT sentiment_polarity AS score FROM silver_reviews)
  UNION ALL
  SELECT 'sentiment_subjectivity', score, row_number() OVER (ORDER BY score ASC NULLS LAST)
  FROM (SELECT DISTINCT sentiment_subjectivity AS score FROM silver_reviews)
) WHERE ordinal <= 50
