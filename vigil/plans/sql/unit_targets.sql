-- unit_targets
WITH g AS (
  SELECT factory, department, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND factory IS NOT NULL AND department IS NOT NULL
  GROUP BY ALL
)
SELECT 'violation' AS mode, factory, department, n - c AS relevant_checks, n AS total_checks,
       30.0::DOUBLE AS target_rate, CAST(n - c AS DOUBLE) / n * 100 AS actual_rate FROM g
UNION ALL
SELECT 'compliance', factory, department, c, n, 70.0::DOUBLE, CAST(c AS DOUBLE) / n * 100 FROM g
