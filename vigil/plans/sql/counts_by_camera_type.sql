-- counts_by_camera_type
SELECT CASE WHEN violation_type IS NOT DISTINCT FROM 'Compliant' THEN 'compliance' ELSE 'violation' END AS mode,
       camera, violation_type,
       count(*) AS count
FROM ppe_checks
WHERE check_ts IS NOT NULL AND violation_type IS NOT NULL AND camera IS NOT NULL
GROUP BY ALL
