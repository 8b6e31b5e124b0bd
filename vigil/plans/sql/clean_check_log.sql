WITH tidy AS (
    SELECT check_id, check_ts, source_file, loaded_at,
        nullif(trim(regexp_replace(employee_name, ' +', ' ', 'g'), ' '), '') AS employee_name,
        nullif(trim(regexp_replace(shift, ' +', ' ', 'g'), ' '), '') AS shift,
        nullif(trim(regexp_replace(factory, ' +', ' ', 'g'), ' '), '') AS factory,
        nullif(trim(regexp_replace(department, ' +', ' ', 'g'), ' '), '') AS department,
        nullif(trim(regexp_replace(camera, ' +', ' ', 'g'), ' '), '') AS camera,
        nullif(trim(regexp_replace(violation_type, ' +', ' ', 'g'), ' '), '') AS violation_type
    FROM ppe_checks WHERE check_ts IS NOT NULL AND check_ts <> TIMESTAMP '1970-01-01 00:00:00'
),
labels AS (
    SELECT dimension, label, count(*) AS n
    FROM (SELECT employee_name, shift, factory, department, camera, violation_type FROM tidy)
    UNPIVOT (label FOR dimension IN (employee_name, shift, factory, department, camera, violation_type))
    GROUP BY ALL
),
fixed(dimension, spelling) AS (
    VALUES ('shift', 'Morning'), ('shift', 'Evening'), ('violation_type', 'Compliant'), ('violation_type', 'No Helmet'),
        ('violation_type', 'No Vest'), ('violation_type', 'No Gloves'), ('violation_type', 'No Goggles'), ('violation_type', 'Other')
),
spellings AS (
    SELECT l.dimension, lower(label) AS folded, coalesce(max(spelling), arg_min(label, (-n, label))) AS spelling
    FROM labels l LEFT JOIN fixed f ON f.dimension = l.dimension AND lower(f.spelling) = lower(label)
    GROUP BY ALL
)
SELECT DISTINCT check_id, check_ts, e.spelling AS employee_name, s.spelling AS shift, f.spelling AS factory,
    d.spelling AS department, c.spelling AS camera, v.spelling AS violation_type, source_file, loaded_at
FROM tidy t
LEFT JOIN spellings e ON e.dimension = 'employee_name' AND e.folded = lower(t.employee_name)
LEFT JOIN spellings s ON s.dimension = 'shift' AND s.folded = lower(t.shift)
LEFT JOIN spellings f ON f.dimension = 'factory' AND f.folded = lower(t.factory)
LEFT JOIN spellings d ON d.dimension = 'department' AND d.folded = lower(t.department)
LEFT JOIN spellings c ON c.dimension = 'camera' AND c.folded = lower(t.camera)
LEFT JOIN spellings v ON v.dimension = 'violation_type' AND v.folded = lower(t.violation_type)
