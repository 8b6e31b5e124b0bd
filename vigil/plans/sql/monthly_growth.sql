-- monthly_growth
WITH r AS (
WITH g AS (
  SELECT strftime(CAST(check_ts AS DATE), '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL
  GROUP BY ALL
)
SELECT 'violation' AS mode, month, n AS total_checks, n - c AS relevant_checks,
       CAST(n - c AS DOUBLE) / n * 100 AS rate FROM g
UNION ALL
SELECT 'compliance' AS mode, month, n, c, CAST(c AS DOUBLE) / n * 100 FROM g
)
SELECT mode, month, rate, coalesce(rate - lag(rate) OVER (PARTITION BY mode ORDER BY month), 0.0) AS growth FROM r
