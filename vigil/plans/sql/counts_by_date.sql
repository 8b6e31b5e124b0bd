-- counts_by_date
WITH g AS (
  SELECT CAST(check_ts AS DATE) AS check_date, count(*) AS n, count(violation_type) AS nt, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL) AS ce
  FROM ppe_checks
  WHERE check_ts IS NOT NULL
  GROUP BY 1
)
SELECT 'violation' AS mode, check_date, nt - c AS total FROM g WHERE n - c > 0
UNION ALL
SELECT 'compliance' AS mode, check_date, ce AS total FROM g WHERE c > 0
