-- Injuries summed over (injured person, vehicle) pairs of a crash, per make.
SELECT u.VEH_MAKE_ID, CAST(sum(p.TOT_INJRY_CNT) AS BIGINT) AS injury_count
FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
WHERE p.TOT_INJRY_CNT > 0
GROUP BY u.VEH_MAKE_ID
