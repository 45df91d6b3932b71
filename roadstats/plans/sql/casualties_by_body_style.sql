-- Per vehicle body style, on the latest version of each record: its vehicles, their persons
-- with deaths and injuries, and the style's vehicle rows that could not be linked to a crash.
WITH vehicles AS (
    SELECT * FROM crash_units WHERE CRASH_ID IS DISTINCT FROM 99999999
    QUALIFY row_number() OVER (
        PARTITION BY CRASH_ID, UNIT_NBR
        ORDER BY RPT_TS DESC NULLS LAST, VEH_MAKE_ID DESC NULLS LAST, VEH_BODY_STYL_ID DESC NULLS LAST) = 1
), persons AS (
    SELECT * FROM crash_persons WHERE CRASH_ID IS DISTINCT FROM 99999999
    QUALIFY row_number() OVER (
        PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
        ORDER BY RPT_TS DESC NULLS LAST, PRSN_TYPE_ID DESC NULLS LAST, PRSN_GNDR_ID DESC NULLS LAST,
                 PRSN_ETHNICITY_ID DESC NULLS LAST, PRSN_AIRBAG_ID DESC NULLS LAST,
                 DEATH_CNT DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST) = 1
), people AS (
    SELECT CRASH_ID, UNIT_NBR, count(*) AS persons, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
    FROM persons GROUP BY CRASH_ID, UNIT_NBR
), styles AS (
    SELECT v.VEH_BODY_STYL_ID, 1 AS vehicles, p.persons, p.deaths, p.injuries, 0 AS unlinked_rows
    FROM vehicles v LEFT JOIN people p ON v.CRASH_ID = p.CRASH_ID AND v.UNIT_NBR = p.UNIT_NBR
    UNION ALL
    SELECT VEH_BODY_STYL_ID, 0, 0, 0, 0, 1 FROM crash_units WHERE CRASH_ID = 99999999
)
SELECT VEH_BODY_STYL_ID,
       CAST(sum(vehicles) AS BIGINT) AS vehicles,
       CAST(coalesce(sum(persons), 0) AS BIGINT) AS persons,
       CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries,
       CAST(sum(unlinked_rows) AS BIGINT) AS unlinked_rows
FROM styles
GROUP BY VEH_BODY_STYL_ID
