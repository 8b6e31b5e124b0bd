-- counts_by_employee
WITH g AS (
  SELECT employee_name, count(*) AS n, count(violation_type) AS nt, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL) AS ce
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND employee_name IS NOT NULL
  GROUP BY employee_name
)
SELECT 'violation' AS mode, employee_name, n - c AS count FROM g WHERE n - c > 0
UNION ALL
SELECT 'compliance' AS mode, employee_name, c AS count FROM g WHERE c > 0
