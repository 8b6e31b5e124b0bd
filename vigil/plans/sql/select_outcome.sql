-- select_outcome
SELECT CASE WHEN violation_type IS NOT DISTINCT FROM 'Compliant' THEN 'compliance' ELSE 'violation' END AS mode, * FROM ppe_checks
