WITH times AS (
    SELECT DISTINCT camera, check_ts FROM ppe_checks
    WHERE camera IS NOT NULL AND check_ts IS NOT NULL AND check_ts <> TIMESTAMP '1970-01-01 00:00:00'
),
paces AS (
    SELECT camera, date_diff('microsecond', min(check_ts), max(check_ts)) AS span, count(*) - 1 AS gaps
    FROM times GROUP BY camera HAVING count(*) > 1
),
following AS (
    SELECT camera, check_ts AS quiet_from, lead(check_ts) OVER (PARTITION BY camera ORDER BY check_ts) AS quiet_until
    FROM times
),
measured AS (
    SELECT *, date_diff('microsecond', quiet_from, coalesce(quiet_until, (SELECT max(check_ts) FROM times))) AS quiet
    FROM following JOIN paces USING (camera)
)
SELECT camera, quiet_from, quiet_until, quiet / 3600000000.0 AS quiet_hours, span / gaps / 3600000000.0 AS mean_gap_hours
FROM measured
WHERE quiet::HUGEINT * gaps > 10 * span::HUGEINT
