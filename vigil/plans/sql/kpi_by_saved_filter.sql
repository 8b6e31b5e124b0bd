-- kpi_by_saved_filter
WITH v AS (
  SELECT filter_id, lower(mode) AS mode, start_date, end_date,
         employees, shifts, factories, departments, cameras, violation_types
  FROM saved_filters
), kept AS (
  SELECT v.filter_id, v.mode, p.violation_type
  FROM v JOIN ppe_checks p ON
        p.check_ts IS NOT NULL
    AND (v.start_date IS NULL OR CAST(p.check_ts AS DATE) >= v.start_date)
    AND (v.end_date IS NULL OR CAST(p.check_ts AS DATE) <= v.end_date)
    AND (v.employees IS NULL OR len(v.employees) = 0 OR list_position(v.employees, p.employee_name) IS NOT NULL
         OR (p.employee_name IS NULL AND list_position(v.employees, NULL) IS NOT NULL))
    AND (v.shifts IS NULL OR len(v.shifts) = 0 OR list_position(v.shifts, p.shift) IS NOT NULL
         OR (p.shift IS NULL AND list_position(v.shifts, NULL) IS NOT NULL))
    AND (v.factories IS NULL OR len(v.factories) = 0 OR list_position(v.factories, p.factory) IS NOT NULL
         OR (p.factory IS NULL AND list_position(v.factories, NULL) IS NOT NULL))
    AND (v.departments IS NULL OR len(v.departments) = 0 OR list_position(v.departments, p.department) IS NOT NULL
         OR (p.department IS NULL AND list_position(v.departments, NULL) IS NOT NULL))
    AND (v.cameras IS NULL OR len(v.cameras) = 0 OR list_position(v.cameras, p.camera) IS NOT NULL
         OR (p.camera IS NULL AND list_position(v.cameras, NULL) IS NOT NULL))
    AND (v.violation_types IS NULL OR len(v.violation_types) = 0 OR list_position(v.violation_types, p.violation_type) IS NOT NULL
         OR (p.violation_type IS NULL AND list_position(v.violation_types, NULL) IS NOT NULL))
), agg AS (
  SELECT filter_id, count(*) AS total_checks,
         count(*) FILTER (WHERE CASE WHEN mode = 'violation'
                                     THEN violation_type IS DISTINCT FROM 'Compliant'
                                     ELSE violation_type IS NOT DISTINCT FROM 'Compliant' END) AS relevant_checks
  FROM kept GROUP BY filter_id
)
SELECT v.filter_id, CAST(coalesce(a.total_checks, 0) AS BIGINT) AS total_checks,
       CAST(coalesce(a.relevant_checks, 0) AS BIGINT) AS relevant_checks,
       CASE WHEN coalesce(a.total_checks, 0) = 0 THEN 0.0
            ELSE CAST(a.relevant_checks AS DOUBLE) / a.total_checks * 100 END AS current_rate
FROM v LEFT JOIN agg a USING (filter_id)
