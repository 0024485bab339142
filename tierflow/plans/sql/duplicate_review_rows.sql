SELECT 'duplicate_rows' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
  CAST((SELECT count(*) FROM app_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_reviews)) AS BIGINT) AS observed,
  (SELECT count(*) FROM app_reviews) = (SELECT count(*) FROM (SELECT DISTINCT * FROM app_reviews)) AS passed
