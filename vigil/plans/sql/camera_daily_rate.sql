WITH daily AS (
    SELECT camera, CAST(check_ts AS DATE) AS check_date, count(*) AS total_checks,
           count(*) FILTER (violation_type IS DISTINCT FROM 'Compliant') AS violation_checks
    FROM ppe_checks WHERE check_ts IS NOT NULL AND camera IS NOT NULL
    GROUP BY ALL
)
SELECT d.camera, d.check_date, d.total_checks, d.violation_checks,
       d.violation_checks / d.total_checks * 100 AS rate,
       CAST(coalesce(sum(b.total_checks), 0) AS BIGINT) AS trailing_checks,
       sum(b.violation_checks) / sum(b.total_checks) * 100 AS trailing_rate
FROM daily d LEFT JOIN daily b
    ON b.camera = d.camera AND b.check_date BETWEEN d.check_date - 30 AND d.check_date - 1
GROUP BY d.camera, d.check_date, d.total_checks, d.violation_checks
