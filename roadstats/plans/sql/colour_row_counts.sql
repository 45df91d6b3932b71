-- Vehicle rows per colour code, NULL a group.
SELECT VEH_COLOR_ID, count(*) AS unit_rows FROM crash_units GROUP BY VEH_COLOR_ID
