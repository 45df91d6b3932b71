-- Citation numbers found under more than one crash id, with their distinct crashes, charge
-- rows and smallest and largest crash id.
SELECT CITATION_NBR,
       count(DISTINCT CRASH_ID) AS crashes,
       count(*) AS charge_rows,
       min(CRASH_ID) AS first_crash_id,
       max(CRASH_ID) AS last_crash_id
FROM crash_charges
WHERE CITATION_NBR IS NOT NULL
GROUP BY CITATION_NBR
HAVING count(DISTINCT CRASH_ID) > 1
