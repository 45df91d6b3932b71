-- Per crash and unbroken period of the same toll: killed and hurt persons, each judged by the
-- rows of their latest report up to the period's start.
WITH reports AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS,
           coalesce(bool_or(DEATH_CNT > 0), FALSE) AS killed,
           coalesce(bool_or(DEATH_CNT > 0 OR TOT_INJRY_CNT > 0), FALSE) AS hurt
    FROM crash_persons
    WHERE CRASH_ID IS DISTINCT FROM 99999999 AND RPT_TS IS NOT NULL
    GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS
), spans AS (
    SELECT *, lead(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS) AS replaced
    FROM reports
), moments AS (
    SELECT DISTINCT CRASH_ID, RPT_TS AS moment FROM reports
), tolls AS (
    SELECT m.CRASH_ID, moment, count(*) FILTER (WHERE killed) AS killed, count(*) FILTER (WHERE hurt) AS hurt
    FROM moments m
    JOIN spans s ON s.CRASH_ID IS NOT DISTINCT FROM m.CRASH_ID
                AND s.RPT_TS <= moment AND (replaced IS NULL OR replaced > moment)
    GROUP BY m.CRASH_ID, moment
), periods AS (
    SELECT * FROM tolls
    WINDOW w AS (PARTITION BY CRASH_ID ORDER BY moment)
    QUALIFY row_number() OVER w = 1 OR lag(killed) OVER w != killed OR lag(hurt) OVER w != hurt
)
SELECT CRASH_ID, timezone('UTC', moment) AS valid_from,
       timezone('UTC', lead(moment) OVER (PARTITION BY CRASH_ID ORDER BY moment)) AS valid_to,
       killed AS killed_persons, hurt AS hurt_persons
FROM periods
