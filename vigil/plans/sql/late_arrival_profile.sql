-- late_arrival_profile
WITH g AS (
  SELECT date_diff('day', CAST(check_ts AS DATE), CAST(loaded_at AS DATE)) AS delay_days, count(*) AS checks
  FROM ppe_checks GROUP BY 1
)
SELECT CAST(delay_days AS INTEGER) AS delay_days, checks, CAST(checks AS DOUBLE) / sum(checks) OVER () AS share FROM g
