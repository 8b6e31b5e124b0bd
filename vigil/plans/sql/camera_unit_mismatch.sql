-- camera_unit_mismatch
WITH g AS (
  SELECT camera, factory, department, count(*) AS checks
  FROM ppe_checks
  WHERE camera IS NOT NULL AND factory IS NOT NULL AND department IS NOT NULL
    AND regexp_matches(camera, '^F(\d+)-(?:D(\d+)|GATE)-CAM\d+$')
  GROUP BY ALL
), c AS (
  SELECT camera, factory, department,
         regexp_extract(camera, '^F(\d+)-(?:D(\d+)|GATE)-CAM\d+$', 1) AS camera_factory,
         nullif(regexp_extract(camera, '^F(\d+)-(?:D(\d+)|GATE)-CAM\d+$', 2), '') AS camera_department,
         checks
  FROM g
)
SELECT * FROM c
WHERE TRY_CAST(camera_factory AS BIGINT) IS DISTINCT FROM TRY_CAST(factory AS BIGINT)
   OR (camera_department IS NOT NULL
       AND TRY_CAST(camera_department AS BIGINT) IS DISTINCT FROM TRY_CAST(department AS BIGINT))
