-- streaming_kpi_totals
WITH g AS (
  SELECT count(*) AS total_checks,
         count(*) FILTER (WHERE violation_type IS NOT DISTINCT FROM 'Compliant') AS compliant_checks,
         count(*) FILTER (WHERE violation_type IS NOT NULL AND violation_type <> 'Compliant') AS typed_violations
  FROM ppe_checks
)
SELECT total_checks, compliant_checks, total_checks - compliant_checks AS violation_checks, typed_violations,
       CASE WHEN total_checks = 0 THEN 0.0 ELSE CAST(compliant_checks AS DOUBLE) / total_checks * 100 END
         AS compliance_rate,
       CASE WHEN total_checks = 0 THEN 0.0 ELSE CAST(total_checks - compliant_checks AS DOUBLE) / total_checks * 100 END
         AS violation_rate
FROM g
