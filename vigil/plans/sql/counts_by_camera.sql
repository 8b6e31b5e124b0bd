-- counts_by_camera
WITH g AS (
  SELECT camera, count(*) AS n, count(violation_type) AS nt, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL) AS ce
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND camera IS NOT NULL
  GROUP BY camera
)
SELECT 'violation' AS mode, camera, n - c AS total FROM g WHERE n - c > 0
UNION ALL
SELECT 'compliance' AS mode, camera, ce AS total FROM g WHERE c > 0
