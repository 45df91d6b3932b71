-- Crashes with person rows but no vehicle row, with their number of person rows.
SELECT CRASH_ID, count(*) AS person_rows
FROM crash_persons p
WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID)
GROUP BY CRASH_ID
