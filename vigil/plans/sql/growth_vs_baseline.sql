-- growth_vs_baseline
WITH g AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c FROM ppe_checks WHERE check_ts IS NOT NULL
), r AS (
  SELECT 'violation' AS mode, CAST(n - c AS DOUBLE) / n * 100 AS cur FROM g WHERE n > 0
  UNION ALL
  SELECT 'compliance', CAST(c AS DOUBLE) / n * 100 FROM g WHERE n > 0
)
SELECT mode, 'Previous' AS period, 5.0::DOUBLE AS rate, 0.0::DOUBLE AS growth, cur - 5.0 AS total_growth, cur - 5.0 > 0 AS rising FROM r
UNION ALL
SELECT mode, 'Current', cur, cur - 5.0, cur - 5.0, cur - 5.0 > 0 FROM r
