-- Top 5 driver ZIPs by pairs with a vehicle whose factors mention ALCOHOL.
SELECT position, DRVR_ZIP, pair_count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.DRVR_ZIP) AS INTEGER) AS position,
         p.DRVR_ZIP, count(*) AS pair_count
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  WHERE (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
    AND p.DRVR_ZIP IS NOT NULL
  GROUP BY p.DRVR_ZIP) t
WHERE position <= 5
