-- Each month's rate over the checks that had landed by the end of each landing month.
WITH landed AS (
    SELECT strftime(check_ts, '%Y-%m') AS month, strftime(loaded_at, '%Y-%m') AS landed_month,
           COUNT(*) AS n, COUNT(*) FILTER (WHERE violation_type = 'Compliant') AS c
    FROM ppe_checks WHERE check_ts IS NOT NULL GROUP BY ALL
), known AS (
    SELECT now.month, now.landed_month, now.n, SUM(past.n)::BIGINT AS total, SUM(past.c)::BIGINT AS compliant
    FROM landed now JOIN landed past ON past.month = now.month AND past.landed_month <= now.landed_month
    GROUP BY ALL
)
SELECT mode, month, landed_month, n AS new_checks, total AS total_checks,
       CASE mode WHEN 'compliance' THEN compliant ELSE total - compliant END AS relevant_checks,
       CASE mode WHEN 'compliance' THEN compliant ELSE total - compliant END::DOUBLE / total * 100 AS rate
FROM known, (VALUES ('violation'), ('compliance')) AS modes(mode)
