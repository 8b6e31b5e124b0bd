-- check_log_null_profile
SELECT 'check_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE check_id IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'check_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE check_ts IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'employee_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE employee_name IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'shift' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE shift IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'factory' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE factory IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'department' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE department IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'camera' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE camera IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'violation_type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE violation_type IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE source_file IS NULL) AS null_count FROM ppe_checks
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count FROM ppe_checks
