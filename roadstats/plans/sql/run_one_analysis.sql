-- Result lines of report 10 alone (the default analysis number): position, line.
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID NULLS LAST LIMIT 10),
states AS (
  SELECT DRVR_LIC_STATE_ID FROM crash_persons GROUP BY DRVR_LIC_STATE_ID
  ORDER BY count(*) DESC, DRVR_LIC_STATE_ID NULLS LAST LIMIT 25),
makes AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, u.VEH_MAKE_ID NULLS LAST) AS position,
         u.VEH_MAKE_ID, count(*) AS make_count
  FROM crash_charges c JOIN crash_persons p USING (CRASH_ID) JOIN crash_units u USING (CRASH_ID)
  WHERE c.CHARGE LIKE '%SPEEDING%' AND p.DRVR_LIC_TYPE_ID IS NOT NULL
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states)
  GROUP BY u.VEH_MAKE_ID)
SELECT CAST(position AS INTEGER) AS position,
       'Vehicle Make ID: ' || coalesce(VEH_MAKE_ID, 'None') || ', Count: ' || CAST(make_count AS VARCHAR) AS line
FROM makes WHERE position <= 5
