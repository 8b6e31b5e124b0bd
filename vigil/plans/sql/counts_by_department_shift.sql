-- counts_by_department_shift
WITH g AS (
  SELECT department, shift, count(*) AS n, count(violation_type) AS nt, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL) AS ce
  FROM ppe_checks
  WHERE department IS NOT NULL AND shift IS NOT NULL
  GROUP BY department, shift
)
SELECT 'violation' AS mode, department, shift, nt - c AS total FROM g WHERE n - c > 0
UNION ALL
SELECT 'compliance' AS mode, department, shift, c AS total FROM g WHERE c > 0
