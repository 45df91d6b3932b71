-- The colour code on most vehicle rows; ties to the smaller code, NULL last.
SELECT VEH_COLOR_ID, count(*) AS unit_rows FROM crash_units GROUP BY VEH_COLOR_ID
ORDER BY unit_rows DESC, VEH_COLOR_ID NULLS LAST LIMIT 1
