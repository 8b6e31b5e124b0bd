-- repeated_check_audit
WITH copies AS (
  SELECT check_id, check_ts, employee_name, shift, factory, department, camera, violation_type,
         source_file, loaded_at, count(*) AS copies
  FROM ppe_checks
  GROUP BY ALL
  HAVING count(*) > 1
)
SELECT source_file, CAST(loaded_at AS DATE) AS landing_date, count(*) AS repeated_groups,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM copies
GROUP BY ALL
