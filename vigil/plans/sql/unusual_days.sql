WITH daily AS (
    SELECT factory, check_ts::DATE AS check_date, count(*) AS checks,
        count(*) FILTER (violation_type IS DISTINCT FROM 'Compliant') AS violations
    FROM ppe_checks
    WHERE factory IS NOT NULL AND check_ts IS NOT NULL AND check_ts <> TIMESTAMP '1970-01-01 00:00:00'
    GROUP BY 1, 2
),
calendar AS (
    SELECT factory, unnest(generate_series(min(check_date), (SELECT max(check_date) FROM daily), INTERVAL 1 DAY))::DATE AS check_date
    FROM daily GROUP BY factory
),
filled AS (
    SELECT factory, check_date, coalesce(checks, 0) AS checks, coalesce(violations, 0) AS violations
    FROM calendar LEFT JOIN daily USING (factory, check_date)
),
counts AS (
    SELECT factory, check_date, 'checks' AS measure, checks AS day_count FROM filled
    UNION ALL SELECT factory, check_date, 'violations', violations FROM filled
),
normals AS (
    SELECT a.factory, a.check_date, a.measure, a.day_count, median(b.day_count)::DOUBLE AS normal, list(b.day_count) AS before
    FROM counts a JOIN counts b
      ON a.factory = b.factory AND a.measure = b.measure
      AND b.check_date IN (a.check_date - 7, a.check_date - 14, a.check_date - 21, a.check_date - 28, a.check_date - 35,
                           a.check_date - 42, a.check_date - 49, a.check_date - 56, a.check_date - 63)
    GROUP BY ALL HAVING count(*) = 9
),
spreads AS (
    SELECT *, greatest(
        1.4826::DOUBLE * list_aggregate(list_transform(before, lambda x: abs(x - normal)), 'median'),
        sqrt(CASE WHEN normal = 0 THEN 1 ELSE normal END)) AS spread
    FROM normals
)
SELECT factory, check_date, measure, day_count, normal, spread FROM spreads WHERE abs(day_count - normal) > 4 * spread
