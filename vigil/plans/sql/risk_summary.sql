-- risk_summary
WITH g AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c FROM ppe_checks WHERE check_ts IS NOT NULL
), r AS (
  SELECT CASE WHEN n = 0 THEN 0.0 ELSE CAST(c AS DOUBLE) / n * 100 END AS comp,
         CASE WHEN n = 0 THEN 0.0 ELSE CAST(n - c AS DOUBLE) / n * 100 END AS viol FROM g
)
SELECT 'Compliance' AS category, comp AS rate, comp < 80 AS at_risk FROM r
UNION ALL
SELECT 'Violation', viol, viol >= 80 FROM r
