-- (person, vehicle) pairs of a crash per body style and ethnicity.
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pair_count
FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
