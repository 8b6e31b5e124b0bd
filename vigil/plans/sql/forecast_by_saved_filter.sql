-- forecast_by_saved_filter
WITH RECURSIVE v AS (
  SELECT filter_id, lower(mode) AS vmode, start_date, end_date,
         employees, shifts, factories, departments, cameras, violation_types
  FROM saved_filters
), kept AS (
  SELECT v.filter_id, v.vmode, p.check_ts, p.violation_type
  FROM v JOIN ppe_checks p ON
        p.check_ts IS NOT NULL
    AND (v.start_date IS NULL OR CAST(p.check_ts AS DATE) >= v.start_date)
    AND (v.end_date IS NULL OR CAST(p.check_ts AS DATE) <= v.end_date)
    AND (v.employees IS NULL OR len(v.employees) = 0 OR list_position(v.employees, p.employee_name) IS NOT NULL
         OR (p.employee_name IS NULL AND list_position(v.employees, NULL) IS NOT NULL))
    AND (v.shifts IS NULL OR len(v.shifts) = 0 OR list_position(v.shifts, p.shift) IS NOT NULL
         OR (p.shift IS NULL AND list_position(v.shifts, NULL) IS NOT NULL))
    AND (v.factories IS NULL OR len(v.factories) = 0 OR list_position(v.factories, p.factory) IS NOT NULL
         OR (p.factory IS NULL AND list_position(v.factories, NULL) IS NOT NULL))
    AND (v.departments IS NULL OR len(v.departments) = 0 OR list_position(v.departments, p.department) IS NOT NULL
         OR (p.department IS NULL AND list_position(v.departments, NULL) IS NOT NULL))
    AND (v.cameras IS NULL OR len(v.cameras) = 0 OR list_position(v.cameras, p.camera) IS NOT NULL
         OR (p.camera IS NULL AND list_position(v.cameras, NULL) IS NOT NULL))
    AND (v.violation_types IS NULL OR len(v.violation_types) = 0 OR list_position(v.violation_types, p.violation_type) IS NOT NULL
         OR (p.violation_type IS NULL AND list_position(v.violation_types, NULL) IS NOT NULL))
), m AS (
  SELECT filter_id, vmode, strftime(CAST(check_ts AS DATE), '%Y-%m') AS month, count(*) AS n, count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM kept GROUP BY ALL
), y AS (
  SELECT vmode AS mode, filter_id, month, n,
         CASE WHEN vmode = 'violation' THEN n - c ELSE c END AS k,
         CAST(CASE WHEN vmode = 'violation' THEN n - c ELSE c END AS DOUBLE) / n * 100 AS rate
  FROM m
), s AS (
  SELECT *, row_number() OVER (PARTITION BY mode, filter_id, 1 ORDER BY month) AS t FROM y
), info AS (
  SELECT mode, filter_id, count(*) AS months, sum(n) AS n, sum(k) AS k, min(rate) AS lo, max(rate) AS hi,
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
  SELECT i.mode, i.filter_id, g.alpha, g.beta, g.phi, 0 AS t, i.l0 AS l, i.b0 AS b, 0.0::DOUBLE AS sse
  FROM info i, grid g WHERE i.months >= 3
  UNION ALL
  SELECT r.mode, r.filter_id, r.alpha, r.beta, r.phi, r.t + 1,
         (r.l + r.phi * r.b) + r.alpha * (s.rate - (r.l + r.phi * r.b)),
         r.phi * r.b + r.alpha * r.beta * (s.rate - (r.l + r.phi * r.b)),
         r.sse + (s.rate - (r.l + r.phi * r.b)) * (s.rate - (r.l + r.phi * r.b))
  FROM rec r JOIN s ON s.mode = r.mode AND s.filter_id = r.filter_id AND s.t = r.t + 1
), fin AS (
  SELECT r.*, r.l + r.phi * r.b AS pred,
         row_number() OVER (PARTITION BY r.mode, r.filter_id, 1 ORDER BY round(r.sse, 6), r.alpha, r.beta, r.phi) AS rk
  FROM rec r JOIN info i ON i.mode = r.mode AND i.filter_id = r.filter_id AND r.t = i.months
), best AS (
  SELECT mode, filter_id, alpha, beta, phi, sse, pred FROM fin WHERE rk = 1
), pred AS (
  SELECT i.mode, i.filter_id, i.months, i.n, i.k, i.last_month,
         CASE WHEN i.k = 0 THEN 'none' WHEN i.lo = i.hi THEN 'flat' WHEN i.months = 2 THEN 'linear'
              ELSE 'damped_trend' END AS method,
         CASE WHEN i.k = 0 THEN 0.0 WHEN i.lo = i.hi THEN CAST(i.k AS DOUBLE) / i.n * 100
              WHEN i.months = 2 THEN 2 * i.y2 - i.y1 ELSE b.pred END AS raw
  FROM info i LEFT JOIN best b ON b.mode = i.mode AND b.filter_id = i.filter_id
), out AS (
  SELECT *, least(greatest(raw, 0.0), 100.0) AS prediction,
         strftime(CAST(last_month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
  FROM pred
)
SELECT v.filter_id, CAST(coalesce(o.months, 0) AS BIGINT) AS months, coalesce(o.method, 'none') AS method,
       coalesce(o.prediction, 0.0) AS prediction
FROM v LEFT JOIN out o ON o.filter_id = v.filter_id
