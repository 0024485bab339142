-- uses: silver_apps
-- Exact mean rating per category, rounded to two decimals half away from zero.
SELECT category,
  CASE WHEN count(rating) = 0 THEN NULL
       WHEN bool_or(isnan(rating)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(rating) OR abs(rating) >= 1e9) THEN round(avg(rating), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(rating) AND abs(rating) < 1e9 THEN rating END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(rating) AND abs(rating) < 1e9 THEN rating END * 1e6) AS HUGEINT))) + 10000 * count(rating)) // (20000 * count(rating)))
            AS DOUBLE) / 100.0 END AS avg_rating
FROM silver_apps
GROUP BY category
ORDER BY avg_rating DESC NULLS LAST, category
