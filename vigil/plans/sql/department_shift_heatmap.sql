-- department_shift_heatmap
WITH g AS (
  SELECT department, shift, count(violation_type) - count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS v,
         count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND department IS NOT NULL AND shift IS NOT NULL
  GROUP BY ALL
), cells AS (
  SELECT 'violation' AS mode, department, shift, v AS total FROM g WHERE v > 0
  UNION ALL
  SELECT 'compliance', department, shift, c FROM g WHERE c > 0
), d AS (SELECT DISTINCT mode, department FROM cells),
   s AS (SELECT DISTINCT mode, shift FROM cells)
SELECT d.mode, d.department, s.shift, CAST(coalesce(cells.total, 0) AS BIGINT) AS total
FROM d JOIN s ON d.mode = s.mode
LEFT JOIN cells ON cells.mode = d.mode AND cells.department = d.department AND cells.shift = s.shift
