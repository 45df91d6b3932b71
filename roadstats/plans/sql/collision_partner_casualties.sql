WITH vehicle AS (
  SELECT CRASH_ID, UNIT_NBR, min(VEH_BODY_STYL_ID) AS style
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_units WHERE CRASH_ID <> 99999999)
  WHERE age = 1 GROUP BY CRASH_ID, UNIT_NBR),
person AS (
  SELECT CRASH_ID, UNIT_NBR, PRSN_NBR,
         max(CASE WHEN TOT_INJRY_CNT > 0 OR DEATH_CNT > 0 THEN 1 ELSE 0 END) AS hurt,
         max(CASE WHEN DEATH_CNT > 0 THEN 1 ELSE 0 END) AS killed
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_persons WHERE CRASH_ID <> 99999999)
  WHERE age = 1 GROUP BY CRASH_ID, UNIT_NBR, PRSN_NBR),
toll AS (
  SELECT CRASH_ID, UNIT_NBR, count(*) AS persons, sum(hurt) AS hurt, sum(killed) AS killed
  FROM person GROUP BY CRASH_ID, UNIT_NBR),
two AS (SELECT CRASH_ID FROM vehicle GROUP BY CRASH_ID HAVING count(*) = 2)
SELECT own.style AS own_style, other.style AS other_style,
       count(DISTINCT own.CRASH_ID) AS collisions,
       CAST(coalesce(sum(toll.persons), 0) AS BIGINT) AS persons,
       CAST(coalesce(sum(toll.hurt), 0) AS BIGINT) AS hurt_persons,
       CAST(coalesce(sum(toll.killed), 0) AS BIGINT) AS killed_persons
FROM two JOIN vehicle own USING (CRASH_ID)
JOIN vehicle other ON other.CRASH_ID = own.CRASH_ID AND other.UNIT_NBR <> own.UNIT_NBR
LEFT JOIN toll ON toll.CRASH_ID = own.CRASH_ID AND toll.UNIT_NBR = own.UNIT_NBR
GROUP BY own.style, other.style
