-- Top 5 makes by (vehicle, dead driver without airbag deployment) pairs of a crash.
SELECT position, VEH_MAKE_ID, pair_count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, u.VEH_MAKE_ID NULLS LAST) AS INTEGER) AS position,
         u.VEH_MAKE_ID, count(*) AS pair_count
  FROM crash_units u JOIN crash_persons p USING (CRASH_ID)
  WHERE u.VEH_MAKE_ID <> 'NA' AND p.PRSN_TYPE_ID = 'DRIVER' AND p.DEATH_CNT > 0
    AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
  GROUP BY u.VEH_MAKE_ID) t
WHERE position <= 5
