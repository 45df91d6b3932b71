-- Casualties by the greatest excess over the speed limit that a charge of the crash states.
-- Characters that may delimit the number or the words are doubled, so that one delimiter serves two matches.
WITH stated AS (
    SELECT CRASH_ID, CAST(unnest(regexp_extract_all(
        regexp_replace(CHARGE, '([^\p{L}\p{Nd}])', '\1\1', 'g'),
        '(?i)(?:^|[^\p{L}\p{Nd}])([0-9]{1,3}) +MPH +OVER(?:$|[^\p{L}\p{Nd}])', 1)) AS INTEGER) AS excess
    FROM crash_charges WHERE CRASH_ID != 99999999
), crashes AS (
    SELECT CRASH_ID, max(excess) AS excess_mph FROM stated GROUP BY CRASH_ID
), latest AS (
    SELECT * FROM crash_persons
    QUALIFY rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS DESC NULLS LAST) = 1
), people AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, coalesce(bool_or(DEATH_CNT > 0), FALSE) AS killed,
           coalesce(bool_or(DEATH_CNT > 0 OR TOT_INJRY_CNT > 0), FALSE) AS hurt
    FROM latest GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR
)
SELECT excess_mph, count(DISTINCT c.CRASH_ID) AS crashes, count(p.CRASH_ID) AS persons,
       count(*) FILTER (WHERE hurt) AS hurt_persons, count(*) FILTER (WHERE killed) AS killed_persons,
       CASE WHEN count(p.CRASH_ID) > 0 THEN count(*) FILTER (WHERE hurt) / count(p.CRASH_ID) END AS hurt_share
FROM crashes c LEFT JOIN people p USING (CRASH_ID)
GROUP BY excess_mph
