-- first_rows
SELECT * FROM ppe_checks ORDER BY check_id LIMIT 5
