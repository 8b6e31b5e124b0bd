-- department_outcome_mix
WITH base AS (
  SELECT department, violation_type FROM ppe_checks
  WHERE check_ts IS NOT NULL AND department IS NOT NULL AND violation_type IS NOT NULL
), pairs AS (SELECT department, violation_type, count(*) AS k FROM base GROUP BY ALL),
tot AS (SELECT department, sum(k) AS total FROM pairs GROUP BY department),
labels AS (SELECT DISTINCT violation_type FROM pairs)
SELECT t.department, l.violation_type, CAST(coalesce(p.k, 0) AS DOUBLE) / t.total AS share
FROM tot t CROSS JOIN labels l
LEFT JOIN pairs p ON p.department = t.department AND p.violation_type = l.violation_type
