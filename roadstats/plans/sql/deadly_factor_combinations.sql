WITH current AS (
  SELECT CRASH_ID, CONTRIB_FACTR_1_ID AS one, CONTRIB_FACTR_2_ID AS two
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_units WHERE CRASH_ID <> 99999999)
  WHERE age = 1),
fatal AS (
  SELECT DISTINCT CRASH_ID
  FROM (SELECT *, rank() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY RPT_TS DESC) AS age
        FROM crash_persons WHERE CRASH_ID <> 99999999)
  WHERE age = 1 AND DEATH_CNT > 0),
crash AS (
  SELECT CRASH_ID, CRASH_ID IN (SELECT CRASH_ID FROM fatal) AS fatal FROM (SELECT DISTINCT CRASH_ID FROM current)),
total AS (SELECT count(*) AS crashes, count(*) FILTER (fatal) AS deadly FROM crash),
factor AS (
  SELECT DISTINCT CRASH_ID, name FROM (
    SELECT CRASH_ID, one AS name FROM current UNION ALL SELECT CRASH_ID, two FROM current)
  WHERE name NOT IN ('', 'NA')),
chosen AS (
  SELECT CRASH_ID, [name] AS factors FROM factor
  UNION ALL
  SELECT CRASH_ID, [a.name, b.name] FROM factor a JOIN factor b USING (CRASH_ID) WHERE a.name < b.name
  UNION ALL
  SELECT CRASH_ID, [a.name, b.name, c.name]
  FROM factor a JOIN factor b USING (CRASH_ID) JOIN factor c USING (CRASH_ID) WHERE a.name < b.name AND b.name < c.name),
counted AS (
  SELECT factors, count(*) AS crashes, count(*) FILTER (fatal) AS fatal_crashes
  FROM chosen JOIN crash USING (CRASH_ID) GROUP BY factors)
SELECT factors, counted.crashes, fatal_crashes, fatal_crashes / counted.crashes AS fatal_share,
       (fatal_crashes / counted.crashes) / nullif(deadly / total.crashes, 0) AS lift
FROM counted, total WHERE counted.crashes * 1000 >= total.crashes
