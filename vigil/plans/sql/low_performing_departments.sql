-- low_performing_departments
WITH g AS (
  SELECT department, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c FROM ppe_checks
  WHERE check_ts IS NOT NULL AND department IS NOT NULL AND violation_type IS NOT NULL
  GROUP BY department
), r AS (
  SELECT department, CAST(c AS DOUBLE) / n * 100 AS compliance_rate, 100 - CAST(c AS DOUBLE) / n * 100 AS violation_rate FROM g
)
SELECT * FROM r WHERE compliance_rate < 80 OR violation_rate > 80
