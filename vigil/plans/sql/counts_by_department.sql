-- counts_by_department
WITH g AS (
  SELECT department, count(*) AS n, count(violation_type) AS nt, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL) AS ce
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND department IS NOT NULL
  GROUP BY department
)
SELECT 'violation' AS mode, department, nt - c AS total FROM g WHERE n - c > 0
UNION ALL
SELECT 'compliance' AS mode, department, ce AS total FROM g WHERE c > 0
