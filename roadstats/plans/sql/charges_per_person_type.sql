-- Per person type: distinct persons (crash, unit, person number) carrying it, how many of
-- them have a charge row naming them, those charge rows, and the type's unlinked person rows.
WITH typed AS (
    SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID FROM crash_persons
    WHERE CRASH_ID IS DISTINCT FROM 99999999
), charged AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, count(*) AS n
    FROM crash_charges
    GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
), types AS (
    SELECT PRSN_TYPE_ID, count(*) FILTER (WHERE CRASH_ID = 99999999) AS unlinked_rows
    FROM crash_persons GROUP BY PRSN_TYPE_ID
)
SELECT types.PRSN_TYPE_ID,
       count(t.found) AS persons,
       count(c.n) AS charged_persons,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS charge_rows,
       any_value(types.unlinked_rows) AS unlinked_rows
FROM types
LEFT JOIN (SELECT *, TRUE AS found FROM typed) t ON t.PRSN_TYPE_ID IS NOT DISTINCT FROM types.PRSN_TYPE_ID
LEFT JOIN charged c
  ON t.CRASH_ID = c.CRASH_ID AND t.UNIT_NBR = c.UNIT_NBR AND t.PRSN_NBR = c.PRSN_NBR
GROUP BY types.PRSN_TYPE_ID
