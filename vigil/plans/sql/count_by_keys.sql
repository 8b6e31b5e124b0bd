-- count_by_keys
SELECT camera, shift, count(*) AS count
FROM ppe_checks
WHERE camera IS NOT NULL AND shift IS NOT NULL
GROUP BY camera, shift
