-- shift_productivity
WITH g AS (
  SELECT shift, factory, department, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND shift IS NOT NULL AND factory IS NOT NULL AND department IS NOT NULL
  GROUP BY ALL
)
SELECT 'violation' AS mode, shift, factory, department, n AS total_checks, n - c AS relevant_checks,
       CAST(n - c AS DOUBLE) / n * 100 AS rate FROM g
UNION ALL
SELECT 'compliance' AS mode, shift, factory, department, n, c, CAST(c AS DOUBLE) / n * 100 FROM g
