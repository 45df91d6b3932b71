-- Tolls known before 2022 per month of first report, brought to their final size by the growth of older months.
-- Every toll is counted anew from the rows that had been reported by the end of the month in question.
WITH reports AS (
    SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, timezone('UTC', RPT_TS) AS reported,
           coalesce(bool_or(DEATH_CNT > 0), FALSE) AS killed,
           coalesce(bool_or(DEATH_CNT > 0 OR TOT_INJRY_CNT > 0), FALSE) AS hurt
    FROM crash_persons WHERE CRASH_ID != 99999999 AND RPT_TS IS NOT NULL GROUP BY ALL
), dated AS (
    SELECT *, CAST(date_trunc('month', min(reported) OVER (PARTITION BY CRASH_ID)) AS DATE) AS month FROM reports
), ages AS (
    SELECT month, unnest(range(datediff('month', month, DATE '2022-01-01'))) AS age
    FROM (SELECT DISTINCT month FROM dated WHERE month < DATE '2022-01-01')
    UNION ALL SELECT DISTINCT month, 9999 FROM dated WHERE month < DATE '2022-01-01'
), standing AS (
    SELECT a.month, a.age, d.killed, d.hurt
    FROM ages a JOIN dated d ON d.month = a.month AND d.reported < a.month + to_months(CAST(a.age + 1 AS INTEGER))
    QUALIFY row_number() OVER (PARTITION BY a.month, a.age, CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY reported DESC) = 1
), tolls AS (
    SELECT month, age, count(*) FILTER (WHERE hurt) AS hurt, count(*) FILTER (WHERE killed) AS killed
    FROM standing GROUP BY month, age
), growth AS (
    SELECT a.age, CASE WHEN sum(a.hurt) = 0 THEN 1 ELSE sum(b.hurt) / sum(a.hurt) END AS hurt,
           CASE WHEN sum(a.killed) = 0 THEN 1 ELSE sum(b.killed) / sum(a.killed) END AS killed
    FROM tolls a JOIN tolls b ON b.month = a.month AND b.age = a.age + 1
    GROUP BY a.age
), latest AS (
    SELECT * FROM tolls WHERE age < 9999 QUALIFY row_number() OVER (PARTITION BY month ORDER BY age DESC) = 1
), final AS (
    SELECT l.month, product(g.hurt) AS hurt, product(g.killed) AS killed
    FROM latest l JOIN growth g ON g.age >= l.age GROUP BY l.month
)
SELECT l.month, l.hurt AS known_hurt, l.hurt * coalesce(f.hurt, 1.0::DOUBLE) AS expected_hurt, p.hurt AS present_hurt,
       l.killed AS known_killed, l.killed * coalesce(f.killed, 1.0::DOUBLE) AS expected_killed, p.killed AS present_killed
FROM latest l LEFT JOIN final f USING (month) JOIN tolls p ON p.month = l.month AND p.age = 9999
