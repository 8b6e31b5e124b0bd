-- shift_totals
WITH g AS (
  SELECT shift, count(violation_type) - count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS v,
         count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS c
  FROM ppe_checks
  WHERE check_ts IS NOT NULL AND factory IS NOT NULL AND shift IS NOT NULL
  GROUP BY shift
), s(shift) AS (VALUES ('Morning'), ('Evening'))
SELECT 'violation' AS mode, s.shift,
       CAST(coalesce((SELECT sum(v) FROM g WHERE g.shift = s.shift), 0) AS BIGINT) AS total,
       CAST(coalesce((SELECT max(v) FROM g), 0) AS BIGINT) AS max_total
FROM s
UNION ALL
SELECT 'compliance' AS mode, s.shift,
       CAST(coalesce((SELECT sum(c) FROM g WHERE g.shift = s.shift), 0) AS BIGINT),
       CAST(coalesce((SELECT max(c) FROM g), 0) AS BIGINT)
FROM s
