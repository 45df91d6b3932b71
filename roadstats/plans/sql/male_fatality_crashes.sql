-- Distinct crashes with a MALE person row carrying more than two deaths.
SELECT count(*) AS crash_count
FROM (SELECT DISTINCT CRASH_ID FROM crash_persons
      WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2) t
