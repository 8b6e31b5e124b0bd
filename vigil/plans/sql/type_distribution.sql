-- type_distribution
WITH t AS (
  SELECT CASE WHEN violation_type IS NOT DISTINCT FROM 'Compliant' THEN 'compliance' ELSE 'violation' END AS mode, violation_type, count(*) AS count
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND violation_type IS NOT NULL
  GROUP BY ALL
)
SELECT mode, violation_type, count, CAST(count AS DOUBLE) / sum(count) OVER (PARTITION BY mode) AS share FROM t
