-- Distinct crashes with a driver of any licence type and a hit-and-run vehicle.
SELECT count(*) AS crash_count
FROM (SELECT DISTINCT CRASH_ID FROM crash_persons
      WHERE PRSN_TYPE_ID = 'DRIVER' AND DRVR_LIC_TYPE_ID IS NOT NULL
        AND CRASH_ID IN (SELECT CRASH_ID FROM crash_units WHERE VEH_HNR_FL = 'Y')) t
