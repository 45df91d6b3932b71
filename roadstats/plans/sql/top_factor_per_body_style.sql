-- Per body style the commonest first contributing factors, ties kept.
SELECT VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, unit_rows FROM (
  SELECT VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID, count(*) AS unit_rows,
         max(count(*)) OVER (PARTITION BY VEH_BODY_STYL_ID) AS best
  FROM crash_units GROUP BY VEH_BODY_STYL_ID, CONTRIB_FACTR_1_ID) t
WHERE unit_rows = best
