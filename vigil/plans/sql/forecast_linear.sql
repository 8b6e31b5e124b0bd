-- forecast_linear
WITH m AS (
  SELECT strftime(CAST(check_ts AS DATE), '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks WHERE check_ts IS NOT NULL GROUP BY 1
), y AS (
  SELECT 'violation' AS mode, month, CAST(n - c AS DOUBLE) / n * 100 AS rate FROM m
  UNION ALL
  SELECT 'compliance', month, CAST(c AS DOUBLE) / n * 100 FROM m
), x AS (
  SELECT mode, rate, row_number() OVER (PARTITION BY mode ORDER BY month) - 1 AS x FROM y
), f AS (
  SELECT mode, count(*) AS months, regr_slope(rate, x) AS slope, regr_intercept(rate, x) AS intercept
  FROM x GROUP BY mode HAVING count(*) >= 2
)
SELECT mode, months, slope, intercept, intercept + slope * months AS prediction FROM f
