-- refresh_daily_measures
SELECT CAST(check_ts AS DATE) AS check_date, factory, department,
       count(*) AS n_checks, count(violation_type) AS n_with_outcome,
       count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS n_compliant,
       count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant' AND employee_name IS NOT NULL)
         AS n_compliant_with_employee
FROM ppe_checks
WHERE check_ts IS NOT NULL AND factory IS NOT NULL AND department IS NOT NULL
GROUP BY ALL
