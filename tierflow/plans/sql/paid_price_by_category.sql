-- uses: silver_apps
SELECT category, count(*) AS listings, count(*) FILTER (WHERE type = 'Paid') AS paid_listings,
  CASE WHEN count(p) = 0 THEN NULL
       WHEN bool_or(isnan(p)) THEN CAST('nan' AS DOUBLE)
       WHEN bool_or(isinf(p) OR abs(p) >= 1e9) THEN round(avg(p), 2) + 0.0
       ELSE CAST(sign(sum(CAST(round(CASE WHEN isfinite(p) AND abs(p) < 1e9 THEN p END * 1e6) AS HUGEINT)))
                 * ((2 * abs(sum(CAST(round(CASE WHEN isfinite(p) AND abs(p) < 1e9 THEN p END * 1e6) AS HUGEINT))) + 10000 * count(p))
                    // (20000 * count(p))) AS DOUBLE) / 100.0 END AS avg_paid_price
FROM (SELECT *, CASE WHEN type = 'Paid' THEN price END AS p FROM silver_apps)
GROUP BY category
