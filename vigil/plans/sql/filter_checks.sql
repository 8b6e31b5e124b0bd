-- filter_checks
SELECT * FROM ppe_checks
WHERE check_ts IS NOT NULL
  AND CAST(check_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
  AND shift IN ('Morning', 'Night')
  AND factory IN ('1', '3')
