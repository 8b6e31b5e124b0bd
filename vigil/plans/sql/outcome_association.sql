-- Chi-square and Cramer's V of each dimension against the outcome of checks, over the full
-- table of values and classes.
WITH long AS (
    SELECT d.dimension, d.value, violation_type
    FROM ppe_checks, UNNEST([
        {'dimension': 'factory', 'value': factory},
        {'dimension': 'department', 'value': department},
        {'dimension': 'shift', 'value': shift},
        {'dimension': 'camera', 'value': camera},
        {'dimension': 'employee_name', 'value': employee_name}
    ]) AS u(d)
    WHERE check_ts IS NOT NULL AND d.value IS NOT NULL
), classed AS (
    SELECT dimension, 'violation' AS outcome, value,
           CASE WHEN violation_type = 'Compliant' THEN 'compliant' ELSE 'other' END AS class
    FROM long
    UNION ALL
    SELECT dimension, 'kind', value, violation_type FROM long
    WHERE violation_type IS NOT NULL AND violation_type <> 'Compliant'
), totals AS (
    SELECT dimension, outcome, COUNT(*) AS checks, COUNT(DISTINCT value) AS r, COUNT(DISTINCT class) AS c
    FROM classed GROUP BY ALL
), by_value AS (
    SELECT dimension, outcome, value, COUNT(*) AS n FROM classed GROUP BY ALL
), by_class AS (
    SELECT dimension, outcome, class, COUNT(*) AS n FROM classed GROUP BY ALL
), observed AS (
    SELECT dimension, outcome, value, class, COUNT(*) AS n FROM classed GROUP BY ALL
), chi AS (
    SELECT v.dimension, v.outcome,
           SUM((COALESCE(o.n, 0) - v.n::DOUBLE * k.n / t.checks) ^ 2 / (v.n::DOUBLE * k.n / t.checks)) AS x
    FROM by_value v
    JOIN by_class k USING (dimension, outcome)
    JOIN totals t USING (dimension, outcome)
    LEFT JOIN observed o ON o.dimension = v.dimension AND o.outcome = v.outcome AND o.value = v.value AND o.class = k.class
    GROUP BY ALL
)
SELECT dimension, outcome, checks,
       CASE WHEN LEAST(r, c) = 1 THEN 0 ELSE x END AS chi_square,
       (r - 1) * (c - 1) AS degrees,
       CASE WHEN LEAST(r, c) > 1 THEN SQRT(x / (checks * (LEAST(r, c) - 1))) END AS cramers_v
FROM totals JOIN chi USING (dimension, outcome)
