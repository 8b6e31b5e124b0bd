-- refresh_daily_employee_measures
SELECT CAST(check_ts AS DATE) AS check_date, employee_name,
       count(*) AS n_checks, count(violation_type) AS n_with_outcome,
       count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS n_compliant,
       count(*) FILTER (WHERE violation_type IS DISTINCT FROM 'Compliant') AS n_violations
FROM ppe_checks
WHERE check_ts IS NOT NULL AND employee_name IS NOT NULL
GROUP BY ALL
