-- last_rows
SELECT * FROM (SELECT * FROM ppe_checks ORDER BY check_id DESC LIMIT 5) ORDER BY check_id
