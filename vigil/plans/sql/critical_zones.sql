-- critical_zones
WITH r AS (
WITH g AS (
  SELECT factory, department, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE factory IS NOT NULL AND department IS NOT NULL
  GROUP BY ALL
)
SELECT 'violation' AS mode, factory, department, n AS total_checks, n - c AS relevant_checks,
       CAST(n - c AS DOUBLE) / n * 100 AS rate FROM g
UNION ALL
SELECT 'compliance' AS mode, factory, department, n, c, CAST(c AS DOUBLE) / n * 100 FROM g
)
SELECT mode, factory, department, rate, CASE WHEN mode = 'violation' THEN
         CASE WHEN rate <= 30 THEN 'Green Zone' WHEN rate <= 50 THEN 'Yellow Zone' ELSE 'Red Zone' END
       ELSE
         CASE WHEN rate <= 50 THEN 'Red Zone' WHEN rate <= 80 THEN 'Yellow Zone' ELSE 'Green Zone' END
       END AS zone FROM r
