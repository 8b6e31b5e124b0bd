-- checks_with_month
SELECT check_id, CAST(check_ts AS DATE) AS check_date, strftime(CAST(check_ts AS DATE), '%Y-%m') AS month FROM ppe_checks
