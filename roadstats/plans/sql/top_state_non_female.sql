-- Licensing state with the most (non-female person, vehicle) pairs of a crash.
SELECT DRVR_LIC_STATE_ID, pair_count FROM (
  SELECT p.DRVR_LIC_STATE_ID, count(*) AS pair_count
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  WHERE p.PRSN_GNDR_ID <> 'FEMALE'
  GROUP BY p.DRVR_LIC_STATE_ID) t
ORDER BY pair_count DESC, DRVR_LIC_STATE_ID NULLS LAST
LIMIT 1
