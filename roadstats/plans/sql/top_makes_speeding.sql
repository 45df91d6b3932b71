-- Top 5 makes by (speeding charge, licensed person in a top-25 state, vehicle of a
-- top-10 colour) triples of a crash; both lists rank the unfiltered tables by rows.
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID NULLS LAST LIMIT 10),
states AS (
  SELECT DRVR_LIC_STATE_ID FROM crash_persons GROUP BY DRVR_LIC_STATE_ID
  ORDER BY count(*) DESC, DRVR_LIC_STATE_ID NULLS LAST LIMIT 25),
makes AS (
  SELECT u.VEH_MAKE_ID, count(*) AS make_count
  FROM crash_charges c JOIN crash_persons p USING (CRASH_ID) JOIN crash_units u USING (CRASH_ID)
  WHERE c.CHARGE LIKE '%SPEEDING%' AND p.DRVR_LIC_TYPE_ID IS NOT NULL
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states)
  GROUP BY u.VEH_MAKE_ID)
SELECT position, VEH_MAKE_ID, make_count FROM (
  SELECT CAST(row_number() OVER (ORDER BY make_count DESC, VEH_MAKE_ID NULLS LAST) AS INTEGER) AS position,
         VEH_MAKE_ID, make_count FROM makes) t
WHERE position <= 5
