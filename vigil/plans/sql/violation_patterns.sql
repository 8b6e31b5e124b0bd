WITH checks AS (
    SELECT employee_name, shift, factory, department, camera, (violation_type IS DISTINCT FROM 'Compliant')::INT AS v
    FROM ppe_checks
    WHERE check_ts IS NOT NULL AND employee_name IS NOT NULL AND shift IS NOT NULL
      AND factory IS NOT NULL AND department IS NOT NULL AND camera IS NOT NULL
),
patterns AS (
    SELECT employee_name, shift, factory, department, camera, count(*) AS n, sum(v)::BIGINT AS v
    FROM checks GROUP BY CUBE (employee_name, shift, factory, department, camera)
),
everything AS (SELECT n FROM patterns WHERE coalesce(employee_name, shift, factory, department, camera) IS NULL)
SELECT employee_name, shift, factory, department, camera, n AS total_checks, v AS violation_checks, v / n * 100 AS rate
FROM patterns p
WHERE coalesce(employee_name, shift, factory, department, camera) IS NOT NULL
  AND n >= 0.001 * (SELECT n FROM everything) AND v * 2 > n
  AND NOT EXISTS (
    SELECT 1 FROM patterns w
    WHERE w.v * p.n >= p.v * w.n
      AND (w.employee_name IS NULL OR w.employee_name = p.employee_name) AND (w.shift IS NULL OR w.shift = p.shift)
      AND (w.factory IS NULL OR w.factory = p.factory) AND (w.department IS NULL OR w.department = p.department)
      AND (w.camera IS NULL OR w.camera = p.camera)
      AND (w.employee_name IS NOT NULL)::INT + (w.shift IS NOT NULL)::INT + (w.factory IS NOT NULL)::INT
          + (w.department IS NOT NULL)::INT + (w.camera IS NOT NULL)::INT
        = (p.employee_name IS NOT NULL)::INT + (p.shift IS NOT NULL)::INT + (p.factory IS NOT NULL)::INT
          + (p.department IS NOT NULL)::INT + (p.camera IS NOT NULL)::INT - 1
  )
