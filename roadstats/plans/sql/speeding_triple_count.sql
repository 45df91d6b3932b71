-- (speeding charge, person, vehicle) row triples sharing a crash id.
SELECT count(*) AS triple_count
FROM crash_charges c JOIN crash_persons p USING (CRASH_ID) JOIN crash_units u USING (CRASH_ID)
WHERE c.CHARGE LIKE '%SPEEDING%'
