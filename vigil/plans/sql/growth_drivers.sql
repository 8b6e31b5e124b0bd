WITH units AS (
    SELECT date_trunc('month', check_ts) AS month, factory, department, count(*) AS n,
        count(*) FILTER (violation_type IS DISTINCT FROM 'Compliant') AS v
    FROM ppe_checks WHERE check_ts IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS before, sum(n) AS n, sum(v) AS v FROM units GROUP BY month
),
pairs AS (SELECT a.month, a.before, a.n AS all1, a.v / a.n * 100 AS rate1, b.n AS all0, b.v / b.n * 100 AS rate0 FROM months a JOIN months b ON b.month = a.before),
involved AS (SELECT DISTINCT p.*, factory, department FROM pairs p JOIN units u ON u.month IN (p.month, p.before)),
measured AS (
    SELECT i.*, coalesce(a.n, 0) / all0 AS s0, coalesce(b.n, 0) / all1 AS s1,
        coalesce(a.v / a.n, b.v / b.n) * 100 AS r0, coalesce(b.v / b.n, a.v / a.n) * 100 AS r1
    FROM involved i
    LEFT JOIN units a ON a.month = i.before AND a.factory IS NOT DISTINCT FROM i.factory AND a.department IS NOT DISTINCT FROM i.department
    LEFT JOIN units b ON b.month = i.month AND b.factory IS NOT DISTINCT FROM i.factory AND b.department IS NOT DISTINCT FROM i.department
)
SELECT strftime(month, '%Y-%m') AS month, factory, department,
    (s0 + s1) / 2 * (r1 - r0) AS rate_effect, (s1 - s0) * ((r0 + r1) / 2 - (rate0 + rate1) / 2) AS mix_effect
FROM measured
