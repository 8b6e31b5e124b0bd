-- next_month_prediction_as_written
WITH g AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, max(strftime(CAST(check_ts AS DATE), '%Y-%m')) AS month
  FROM ppe_checks WHERE check_ts IS NOT NULL
)
SELECT 'violation' AS mode, CAST(n - c AS DOUBLE) / n * 100 AS prediction, month FROM g WHERE n > 0
UNION ALL
SELECT 'compliance', CAST(c AS DOUBLE) / n * 100, month FROM g WHERE n > 0
