WITH vehicle AS (
  SELECT CRASH_ID, UNIT_NBR, min(VEH_MAKE_ID) AS make, min(VEH_BODY_STYL_ID) AS style
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_units WHERE CRASH_ID <> 99999999)
  WHERE age = 1 GROUP BY CRASH_ID, UNIT_NBR),
hurt AS (
  SELECT DISTINCT CRASH_ID, UNIT_NBR
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_persons WHERE CRASH_ID <> 99999999)
  WHERE age = 1 AND (TOT_INJRY_CNT > 0 OR DEATH_CNT > 0)),
judged AS (
  SELECT make, style, CASE WHEN hurt.CRASH_ID IS NULL THEN 0 ELSE 1 END AS harmed
  FROM vehicle LEFT JOIN hurt USING (CRASH_ID, UNIT_NBR)),
rated AS (SELECT make, harmed, avg(harmed) OVER (PARTITION BY style) AS rate FROM judged)
SELECT make AS VEH_MAKE_ID, count(*) AS vehicles, CAST(sum(harmed) AS BIGINT) AS harmed_vehicles,
       sum(rate) AS expected_vehicles, sum(harmed) / nullif(sum(rate), 0) AS injury_ratio
FROM rated GROUP BY make
