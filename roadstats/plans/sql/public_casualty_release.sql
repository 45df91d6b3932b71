-- Casualties by role, gender, ethnicity and the finest ZIP area that holds at least ten persons.
WITH current AS (
    SELECT DISTINCT * FROM (
        SELECT * FROM crash_persons WHERE CRASH_ID != 99999999
        QUALIFY rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS DESC NULLS LAST) = 1)
), people AS (
    SELECT PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
           CASE WHEN regexp_full_match(DRVR_ZIP, '[0-9]{5}(-[0-9]{4})?') THEN left(DRVR_ZIP, 5) END AS zip,
           coalesce(DEATH_CNT > 0, FALSE) AS killed,
           coalesce(DEATH_CNT > 0, FALSE) OR coalesce(TOT_INJRY_CNT > 0, FALSE) AS hurt
    FROM current
), by_five AS (
    SELECT *, count(*) OVER (PARTITION BY PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip) AS five FROM people
), by_three AS (
    SELECT *, count(*) OVER (PARTITION BY PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, left(zip, 3), five >= 10) AS three
    FROM by_five
)
SELECT PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID,
       CASE WHEN five >= 10 THEN zip WHEN three >= 10 THEN left(zip, 3) END AS zip_area,
       count(*) AS persons, count(*) FILTER (WHERE hurt) AS hurt_persons, count(*) FILTER (WHERE killed) AS killed_persons
FROM by_three
GROUP BY ALL
HAVING count(*) >= 10
