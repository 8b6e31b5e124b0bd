-- daily_rate
WITH g AS (
  SELECT CAST(check_ts AS DATE) AS check_date, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL
  GROUP BY ALL
)
SELECT 'violation' AS mode, check_date, n AS total_checks, n - c AS relevant_checks,
       CAST(n - c AS DOUBLE) / n * 100 AS rate FROM g
UNION ALL
SELECT 'compliance' AS mode, check_date, n, c, CAST(c AS DOUBLE) / n * 100 FROM g
