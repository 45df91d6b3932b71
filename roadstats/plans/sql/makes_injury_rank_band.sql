-- Makes at dense ranks 3 to 5 by injuries summed over person and vehicle pairs.
SELECT VEH_MAKE_ID, injury_count, place FROM (
  SELECT u.VEH_MAKE_ID, CAST(sum(p.TOT_INJRY_CNT) AS BIGINT) AS injury_count,
         CAST(dense_rank() OVER (ORDER BY sum(p.TOT_INJRY_CNT) DESC) AS INTEGER) AS place
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  WHERE p.TOT_INJRY_CNT > 0
  GROUP BY u.VEH_MAKE_ID) t
WHERE place BETWEEN 3 AND 5
