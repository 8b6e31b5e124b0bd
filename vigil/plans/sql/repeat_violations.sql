WITH violations AS (
    SELECT check_id, employee_name, check_ts, violation_type FROM ppe_checks
    WHERE employee_name IS NOT NULL AND check_ts IS NOT NULL AND check_ts <> TIMESTAMP '1970-01-01 00:00:00'
      AND violation_type IS DISTINCT FROM 'Compliant'
)
SELECT check_id, employee_name, check_ts, violation_type,
    max(check_ts) OVER (PARTITION BY employee_name ORDER BY check_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_ts,
    max(check_ts) OVER (PARTITION BY employee_name, violation_type ORDER BY check_ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_same_ts
FROM violations
