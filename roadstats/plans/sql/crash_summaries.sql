-- One row per crash id present in any of the four tables: its persons and vehicles by the
-- latest version of each record, their deaths and injuries, and its charge and damage rows.
WITH ids AS (
    SELECT CRASH_ID FROM crash_persons
    UNION SELECT CRASH_ID FROM crash_units
    UNION SELECT CRASH_ID FROM crash_charges
    UNION SELECT CRASH_ID FROM crash_damages
), persons AS (
    SELECT * FROM crash_persons WHERE CRASH_ID IS DISTINCT FROM 99999999
    QUALIFY row_number() OVER (
        PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
        ORDER BY RPT_TS DESC NULLS LAST, PRSN_TYPE_ID DESC NULLS LAST, PRSN_GNDR_ID DESC NULLS LAST,
                 PRSN_ETHNICITY_ID DESC NULLS LAST, PRSN_AIRBAG_ID DESC NULLS LAST,
                 DEATH_CNT DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST) = 1
    UNION ALL SELECT DISTINCT * FROM crash_persons WHERE CRASH_ID = 99999999
), vehicles AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_units WHERE CRASH_ID IS DISTINCT FROM 99999999
    UNION ALL SELECT CRASH_ID, UNIT_NBR FROM (SELECT DISTINCT * FROM crash_units) u WHERE CRASH_ID = 99999999
), p AS (
    SELECT CRASH_ID, count(*) AS n, sum(DEATH_CNT) AS deaths, sum(TOT_INJRY_CNT) AS injuries
    FROM persons GROUP BY CRASH_ID
), u AS (
    SELECT CRASH_ID, count(*) AS n FROM vehicles GROUP BY CRASH_ID
), c AS (
    SELECT CRASH_ID, count(*) AS n FROM crash_charges GROUP BY CRASH_ID
), d AS (
    SELECT CRASH_ID, count(*) AS n FROM crash_damages GROUP BY CRASH_ID
)
SELECT ids.CRASH_ID,
       CAST(coalesce(p.n, 0) AS BIGINT) AS persons,
       CAST(coalesce(p.deaths, 0) AS BIGINT) AS deaths,
       CAST(coalesce(p.injuries, 0) AS BIGINT) AS injuries,
       CAST(coalesce(u.n, 0) AS BIGINT) AS vehicles,
       CAST(coalesce(c.n, 0) AS BIGINT) AS charge_rows,
       CAST(coalesce(d.n, 0) AS BIGINT) AS damage_rows
FROM ids
LEFT JOIN p ON p.CRASH_ID = ids.CRASH_ID
LEFT JOIN u ON u.CRASH_ID = ids.CRASH_ID
LEFT JOIN c ON c.CRASH_ID = ids.CRASH_ID
LEFT JOIN d ON d.CRASH_ID = ids.CRASH_ID
