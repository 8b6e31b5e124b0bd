-- forecast_flat
WITH m AS (
  SELECT strftime(CAST(check_ts AS DATE), '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks WHERE check_ts IS NOT NULL GROUP BY 1
), y AS (
  SELECT 'violation' AS mode, CAST(n - c AS DOUBLE) / n * 100 AS rate, n, n - c AS k FROM m
  UNION ALL
  SELECT 'compliance', CAST(c AS DOUBLE) / n * 100, n, c FROM m
), s AS (
  SELECT mode, min(rate) = max(rate) AS is_flat, CAST(sum(k) AS DOUBLE) / sum(n) * 100 AS current_rate
  FROM y GROUP BY mode
)
SELECT mode, is_flat, current_rate, CASE WHEN is_flat THEN current_rate END AS prediction FROM s
