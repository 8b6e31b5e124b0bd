-- conform_check_log
SELECT check_id, CAST(check_ts AS DATE) AS check_date, employee_name, shift, factory, department, camera,
       violation_type, source_file, loaded_at
FROM ppe_checks
