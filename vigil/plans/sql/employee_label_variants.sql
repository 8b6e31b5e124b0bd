-- employee_label_variants
WITH labels AS (
  SELECT employee_name, count(*) AS checks,
         lower(regexp_replace(trim(employee_name), '\s+', ' ', 'g')) AS normalized_name
  FROM ppe_checks WHERE employee_name IS NOT NULL GROUP BY employee_name
), v AS (
  SELECT *, count(*) OVER (PARTITION BY normalized_name) AS variants FROM labels
)
SELECT normalized_name, employee_name, checks, variants FROM v WHERE variants > 1
