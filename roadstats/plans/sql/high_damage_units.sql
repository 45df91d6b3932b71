-- Vehicle rows whose damage level, read as a whole number, is above 4.
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, TRY_CAST(level AS INTEGER) AS damage_level FROM (
  SELECT *, TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS HUGEINT) AS level
  FROM crash_units) t
WHERE level > 4
