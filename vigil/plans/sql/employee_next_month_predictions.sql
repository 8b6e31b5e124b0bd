-- employee_next_month_predictions
WITH RECURSIVE m AS (
  SELECT employee_name, strftime(CAST(check_ts AS DATE), '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks WHERE check_ts IS NOT NULL AND employee_name IS NOT NULL
  GROUP BY ALL
), y AS (
  SELECT 'violation' AS mode, employee_name, month, n, n - c AS k, CAST(n - c AS DOUBLE) / n * 100 AS rate FROM m
  UNION ALL
  SELECT 'compliance' AS mode, employee_name, month, n, c AS k, CAST(c AS DOUBLE) / n * 100 AS rate FROM m
), s AS (
  SELECT *, row_number() OVER (PARTITION BY mode, employee_name, 1 ORDER BY month) AS t FROM y
), info AS (
  SELECT mode, employee_name, count(*) AS months, sum(n) AS n, sum(k) AS k, min(rate) AS lo, max(rate) AS hi,
         max(month) AS last_month,
         max(rate) FILTER (WHERE t = 1) AS y1, max(rate) FILTER (WHERE t = 2) AS y2,
         regr_slope(rate, t) FILTER (WHERE t <= 10) AS b0,
         regr_intercept(rate, t) FILTER (WHERE t <= 10) AS l0
  FROM s GROUP BY ALL
), grid AS (
  SELECT a / 10 AS alpha, b / 10 AS beta, CAST(phi AS DOUBLE) AS phi
  FROM range(1, 10) ra(a), range(0, 10) rb(b), (VALUES (0.8), (0.85), (0.9), (0.95), (0.98)) p(phi)
  WHERE b <= a
), rec AS (
  SELECT i.mode, i.employee_name, g.alpha, g.beta, g.phi, 0 AS t, i.l0 AS l, i.b0 AS b, 0.0::DOUBLE AS sse
  FROM info i, grid g WHERE i.months >= 3
  UNION ALL
  SELECT r.mode, r.employee_name, r.alpha, r.beta, r.phi, r.t + 1,
         (r.l + r.phi * r.b) + r.alpha * (s.rate - (r.l + r.phi * r.b)),
         r.phi * r.b + r.alpha * r.beta * (s.rate - (r.l + r.phi * r.b)),
         r.sse + (s.rate - (r.l + r.phi * r.b)) * (s.rate - (r.l + r.phi * r.b))
  FROM rec r JOIN s ON s.mode = r.mode AND s.employee_name = r.employee_name AND s.t = r.t + 1
), fin AS (
  SELECT r.*, r.l + r.phi * r.b AS pred,
         row_number() OVER (PARTITION BY r.mode, r.employee_name, 1 ORDER BY round(r.sse, 6), r.alpha, r.beta, r.phi) AS rk
  FROM rec r JOIN info i ON i.mode = r.mode AND i.employee_name = r.employee_name AND r.t = i.months
), best AS (
  SELECT mode, employee_name, alpha, beta, phi, sse, pred FROM fin WHERE rk = 1
), pred AS (
  SELECT i.mode, i.employee_name, i.months, i.n, i.k, i.last_month,
         CASE WHEN i.k = 0 THEN 'none' WHEN i.lo = i.hi THEN 'flat' WHEN i.months = 2 THEN 'linear'
              ELSE 'damped_trend' END AS method,
         CASE WHEN i.k = 0 THEN 0.0 WHEN i.lo = i.hi THEN CAST(i.k AS DOUBLE) / i.n * 100
              WHEN i.months = 2 THEN 2 * i.y2 - i.y1 ELSE b.pred END AS raw
  FROM info i LEFT JOIN best b ON b.mode = i.mode AND b.employee_name = i.employee_name
), out AS (
  SELECT *, least(greatest(raw, 0.0), 100.0) AS prediction,
         strftime(CAST(last_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
  FROM pred
)
SELECT mode, employee_name, months, method, prediction, next_month AS month FROM out
