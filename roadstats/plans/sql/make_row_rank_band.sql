-- Makes at dense ranks 2 to 4 by vehicle rows.
SELECT VEH_MAKE_ID, unit_rows, place FROM (
  SELECT VEH_MAKE_ID, count(*) AS unit_rows,
         CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS place
  FROM crash_units GROUP BY VEH_MAKE_ID) t
WHERE place BETWEEN 2 AND 4
