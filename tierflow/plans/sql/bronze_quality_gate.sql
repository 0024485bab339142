-- The bronze rules of quality_rules evaluated against the bronze tables: one row per rule.
WITH rules AS (SELECT * FROM quality_rules WHERE layer = 'bronze'),
apps_text AS (SELECT COLUMNS(*)::VARCHAR FROM app_listings),
user_reviews_text AS (SELECT COLUMNS(*)::VARCHAR FROM app_reviews),
cells AS (
  SELECT 'apps' AS table_name, column_name, v FROM apps_text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'user_reviews' AS table_name, column_name, v FROM user_reviews_text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
column_metrics AS (
  SELECT table_name, column_name,
    count(*) FILTER (WHERE v IS NULL) AS nulls,
    count(*) FILTER (WHERE v IS NOT NULL AND v <> lower(v)) AS not_lower,
    count(*) FILTER (WHERE v IS NOT NULL AND NOT coalesce(
      regexp_full_match(trim(v), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND NOT isinf(TRY_CAST(trim(v) AS DOUBLE)), false)) AS not_finite
  FROM cells GROUP BY ALL
),
key_metrics AS (
  SELECT table_name, column_name, count(*) AS dup_keys FROM (
    SELECT table_name, column_name, v FROM cells WHERE v IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY ALL
),
table_metrics AS (
  SELECT 'apps' AS table_name, (SELECT count(*) FROM app_listings) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM app_listings)) AS d, CAST(NULL AS BIGINT) AS prev_n
  UNION ALL
  SELECT 'user_reviews' AS table_name, (SELECT count(*) FROM app_reviews) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM app_reviews)) AS d, CAST(NULL AS BIGINT) AS prev_n
),
observed AS (
  SELECT r.rule_id, r.check_name, r.threshold, t.n, t.prev_n,
    CASE r.check_name
      WHEN 'row_count_min' THEN t.n
      WHEN 'same_row_count' THEN t.n
      WHEN 'column_present' THEN CASE WHEN c.column_name IS NULL THEN 0 ELSE 1 END
      WHEN 'duplicate_rows' THEN t.n - t.d
      WHEN 'required' THEN c.nulls
      WHEN 'null_fraction' THEN c.nulls
      WHEN 'normalized' THEN c.not_lower
      WHEN 'castable' THEN c.not_finite
      WHEN 'duplicate_keys' THEN CASE WHEN c.column_name IS NULL THEN NULL ELSE coalesce(k.dup_keys, 0) END
    END AS observed
  FROM rules r
  LEFT JOIN table_metrics t ON t.table_name = r.table_name
  LEFT JOIN column_metrics c ON c.table_name = r.table_name AND c.column_name = r.column_name
  LEFT JOIN key_metrics k ON k.table_name = r.table_name AND k.column_name = r.column_name
)
SELECT rule_id, CAST(observed AS BIGINT) AS observed,
  CASE WHEN observed IS NULL THEN false
       WHEN check_name = 'row_count_min' THEN observed >= coalesce(threshold, 1)
       WHEN check_name = 'column_present' THEN observed = 1
       WHEN check_name = 'same_row_count' THEN coalesce(observed = prev_n, false)
       WHEN check_name = 'null_fraction' THEN observed <= coalesce(threshold, 0) * n
       ELSE observed <= coalesce(threshold, 0) END AS passed
FROM observed
