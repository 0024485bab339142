-- uses: silver_apps
SELECT category, count(*) AS listings, count(*) FILTER (WHERE v) AS varying,
  count(*) FILTER (WHERE v) / count(*) AS varying_share
FROM (SELECT category, coalesce(current_ver = 'Varies with device', false)
        OR coalesce(android_ver = 'Varies with device', false) AS v FROM silver_apps)
GROUP BY category
