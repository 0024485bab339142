-- uses: silver_apps, silver_reviews
-- Exact mean review polarity and subjectivity per listing category, over the reviews of the
-- apps listed in the category (each app once per category).
SELECT a.category, count(*) AS reviews,
  CASE WHEN count(r.sentiment_polarity) = 0 THEN NULL
       WHEN bool_or(isnan(r.sentiment_polarity)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(r.sentiment_polarity) OR abs(r.sentiment_polarity) >= 1e9) THEN round(avg(r.sentiment_polarity), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(r.sentiment_polarity) AND abs(r.sentiment_polarity) < 1e9 THEN r.sentiment_polarity END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(r.sentiment_polarity) AND abs(r.sentiment_polarity) < 1e9 THEN r.sentiment_polarity END * 1e6) AS HUGEINT))) + 10000 * count(r.sentiment_polarity))
                    // (20000 * count(r.sentiment_polarity))) AS DOUBLE) / 100.0 END AS avg_sentiment_polarity,
  CASE WHEN count(r.sentiment_subjectivity) = 0 THEN NULL
       WHEN bool_or(isnan(r.sentiment_subjectivity)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(r.sentiment_subjectivity) OR abs(r.sentiment_subjectivity) >= 1e9) THEN round(avg(r.sentiment_subjectivity), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(r.sentiment_subjectivity) AND abs(r.sentiment_subjectivity) < 1e9 THEN r.sentiment_subjectivity END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(r.sentiment_subjectivity) AND abs(r.sentiment_subjectivity) < 1e9 THEN r.sentiment_subjectivity END * 1e6) AS HUGEINT))) + 10000 * count(r.sentiment_subjectivity))
                    // (20000 * count(r.sentiment_subjectivity))) AS DOUBLE) / 100.0 END AS avg_sentiment_subjectivity
FROM (SELECT DISTINCT app, category FROM silver_apps WHERE app IS NOT NULL) a
JOIN silver_reviews r ON r.app = a.app
GROUP BY a.category
