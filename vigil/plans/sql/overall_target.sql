-- overall_target
WITH g AS (
  SELECT count(*) AS n, count(violation_type) - count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS v,
         count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
)
SELECT 'violation' AS mode, v AS relevant_checks, n AS total_checks, CAST(v AS DOUBLE) / n * 100 AS current_rate,
       10.0::DOUBLE AS target_rate FROM g WHERE v > 0
UNION ALL
SELECT 'compliance', c, n, CAST(c AS DOUBLE) / n * 100, 90.0::DOUBLE FROM g WHERE c > 0
