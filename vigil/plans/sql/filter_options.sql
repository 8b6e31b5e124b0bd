-- filter_options
SELECT DISTINCT 'employee_name' AS dimension, employee_name AS value FROM ppe_checks
UNION SELECT DISTINCT 'shift', shift FROM ppe_checks
UNION SELECT DISTINCT 'factory', factory FROM ppe_checks
UNION SELECT DISTINCT 'department', department FROM ppe_checks
UNION SELECT DISTINCT 'camera', camera FROM ppe_checks
UNION SELECT DISTINCT 'violation_type', violation_type FROM ppe_checks
