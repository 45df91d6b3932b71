-- Per licence endorsement label: distinct vehicles (crash, unit) whose driver holds it,
-- how many of them have a charge row for that crash and vehicle, and that share.
WITH held AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID FROM licence_endorsements
), charged AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_charges WHERE UNIT_NBR IS NOT NULL
)
SELECT h.DRVR_LIC_ENDORS_ID,
       count(*) AS vehicles,
       count(c.CRASH_ID) AS charged_vehicles,
       CAST(count(c.CRASH_ID) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS charged_share
FROM held h
LEFT JOIN charged c ON h.CRASH_ID = c.CRASH_ID AND h.UNIT_NBR = c.UNIT_NBR
GROUP BY h.DRVR_LIC_ENDORS_ID
