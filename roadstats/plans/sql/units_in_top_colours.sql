-- Vehicle rows whose colour is among the 10 commonest colour codes.
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM crash_units
WHERE VEH_COLOR_ID IN (
  SELECT VEH_COLOR_ID FROM crash_units GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID NULLS LAST LIMIT 10)
