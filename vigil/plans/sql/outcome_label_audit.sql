-- outcome_label_audit
SELECT violation_type, count(*) AS checks,
       coalesce(violation_type = 'Compliant', FALSE) AS is_compliant,
       coalesce(violation_type IN ('Compliant', 'No Helmet', 'No Vest', 'No Gloves', 'No Goggles', 'Other'), FALSE) AS is_named
FROM ppe_checks GROUP BY violation_type
