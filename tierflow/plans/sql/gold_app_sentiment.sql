-- uses: silver_apps, silver_reviews
-- Exact mean rounded polarity and subjectivity per listed app with silver reviews.
SELECT app,
  CASE WHEN count(sentiment_polarity) = 0 THEN NULL
       WHEN bool_or(isnan(sentiment_polarity)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(sentiment_polarity) OR abs(sentiment_polarity) >= 1e9) THEN round(avg(sentiment_polarity), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(sentiment_polarity) AND abs(sentiment_polarity) < 1e9 THEN sentiment_polarity END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(sentiment_polarity) AND abs(sentiment_polarity) < 1e9 THEN sentiment_polarity END * 1e6) AS HUGEINT))) + 10000 * count(sentiment_polarity))
                    // (20000 * count(sentiment_polarity))) AS DOUBLE) / 100.0 END AS avg_sentiment_polarity,
  CASE WHEN count(sentiment_subjectivity) = 0 THEN NULL
       WHEN bool_or(isnan(sentiment_subjectivity)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(sentiment_subjectivity) OR abs(sentiment_subjectivity) >= 1e9) THEN round(avg(sentiment_subjectivity), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(sentiment_subjectivity) AND abs(sentiment_subjectivity) < 1e9 THEN sentiment_subjectivity END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(sentiment_subjectivity) AND abs(sentiment_subjectivity) < 1e9 THEN sentiment_subjectivity END * 1e6) AS HUGEINT))) + 10000 * count(sentiment_subjectivity))
                    // (20000 * count(sentiment_subjectivity))) AS DOUBLE) / 100.0 END AS avg_sentiment_subjectivity
FROM silver_reviews
WHERE app IN (SELECT app FROM silver_apps WHERE app IS NOT NULL)
GROUP BY app
