-- date_bounds
SELECT min(CAST(check_ts AS DATE)) AS min_date, max(CAST(check_ts AS DATE)) AS max_date FROM ppe_checks
