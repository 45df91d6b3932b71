-- Result lines of the ten crash reports (headings excluded): analysis, position, line.
-- NULL prints as None; counts print in decimal.
WITH
a1 AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT CRASH_ID FROM crash_persons
                             WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT > 2) t),
a2 AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT CRASH_ID FROM crash_units
                             WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%') t),
a3 AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, u.VEH_MAKE_ID NULLS LAST) AS position,
         u.VEH_MAKE_ID
  FROM crash_units u JOIN crash_persons p USING (CRASH_ID)
  WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DEATH_CNT > 0 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
    AND u.VEH_MAKE_ID <> 'NA'
  GROUP BY u.VEH_MAKE_ID),
a4 AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT p.CRASH_ID FROM crash_persons p
    WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.DRVR_LIC_TYPE_ID IS NOT NULL
      AND EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.VEH_HNR_FL = 'Y')) t),
a5 AS (
  SELECT p.DRVR_LIC_STATE_ID, count(*) AS pairs
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  WHERE p.PRSN_GNDR_ID <> 'FEMALE'
  GROUP BY p.DRVR_LIC_STATE_ID
  ORDER BY pairs DESC, p.DRVR_LIC_STATE_ID NULLS LAST LIMIT 1),
a6 AS (
  SELECT VEH_MAKE_ID, injury_count FROM (
    SELECT u.VEH_MAKE_ID, CAST(sum(p.TOT_INJRY_CNT) AS BIGINT) AS injury_count,
           dense_rank() OVER (ORDER BY sum(p.TOT_INJRY_CNT) DESC) AS place
    FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
    WHERE p.TOT_INJRY_CNT > 0
    GROUP BY u.VEH_MAKE_ID) t
  WHERE place BETWEEN 3 AND 5),
a7 AS (
  SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM (
    SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pairs,
           max(count(*)) OVER (PARTITION BY u.VEH_BODY_STYL_ID) AS best
    FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
    GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID) t
  WHERE pairs = best AND VEH_BODY_STYL_ID <> 'NA'),
a8 AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, p.DRVR_ZIP NULLS LAST) AS position, p.DRVR_ZIP
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  WHERE p.DRVR_ZIP IS NOT NULL
    AND (u.CONTRIB_FACTR_1_ID LIKE '%ALCOHOL%' OR u.CONTRIB_FACTR_2_ID LIKE '%ALCOHOL%')
  GROUP BY p.DRVR_ZIP),
a9 AS (
  SELECT count(*) AS n FROM (
    SELECT DISTINCT u.CRASH_ID FROM crash_units u
    WHERE u.FIN_RESP_PROOF_ID = 'Y'
      AND TRY_CAST(nullif(regexp_extract(u.VEH_DMAG_SCL_1_ID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS HUGEINT) > 4
      AND EXISTS (SELECT 1 FROM crash_damages d
                  WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY IS NULL)) t),
colours AS (
  SELECT VEH_COLOR_ID FROM crash_units GROUP BY VEH_COLOR_ID
  ORDER BY count(*) DESC, VEH_COLOR_ID NULLS LAST LIMIT 10),
states AS (
  SELECT DRVR_LIC_STATE_ID FROM crash_persons GROUP BY DRVR_LIC_STATE_ID
  ORDER BY count(*) DESC, DRVR_LIC_STATE_ID NULLS LAST LIMIT 25),
a10 AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, u.VEH_MAKE_ID NULLS LAST) AS position,
         u.VEH_MAKE_ID, count(*) AS make_count
  FROM crash_charges c JOIN crash_persons p USING (CRASH_ID) JOIN crash_units u USING (CRASH_ID)
  WHERE c.CHARGE LIKE '%SPEEDING%' AND p.DRVR_LIC_TYPE_ID IS NOT NULL
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states)
  GROUP BY u.VEH_MAKE_ID),
lines AS (
  SELECT 1 AS analysis, 1 AS position, CAST(n AS VARCHAR) AS line FROM a1
  UNION ALL SELECT 2, 1, CAST(n AS VARCHAR) FROM a2
  UNION ALL SELECT 3, position, 'Vehicle Make ID: ' || coalesce(VEH_MAKE_ID, 'None') FROM a3 WHERE position <= 5
  UNION ALL SELECT 4, 1, CAST(n AS VARCHAR) FROM a4
  UNION ALL SELECT 5, 1, coalesce(DRVR_LIC_STATE_ID, 'None') FROM a5
  UNION ALL SELECT 6, row_number() OVER (ORDER BY injury_count DESC, VEH_MAKE_ID NULLS LAST),
                   'Vehicle Make ID: ' || coalesce(VEH_MAKE_ID, 'None') || ', Injury Count: ' || CAST(injury_count AS VARCHAR)
            FROM a6
  UNION ALL SELECT 7, row_number() OVER (ORDER BY VEH_BODY_STYL_ID NULLS LAST, PRSN_ETHNICITY_ID NULLS LAST),
                   'Body Style ID: ' || coalesce(VEH_BODY_STYL_ID, 'None') || ', Ethnicity ID: ' || coalesce(PRSN_ETHNICITY_ID, 'None')
            FROM a7
  UNION ALL SELECT 8, position, 'Zip Code: ' || DRVR_ZIP FROM a8 WHERE position <= 5
  UNION ALL SELECT 9, 1, CAST(n AS VARCHAR) FROM a9
  UNION ALL SELECT 10, position, 'Vehicle Make ID: ' || coalesce(VEH_MAKE_ID, 'None') || ', Count: ' || CAST(make_count AS VARCHAR)
            FROM a10 WHERE position <= 5)
SELECT CAST(analysis AS INTEGER) AS analysis, CAST(position AS INTEGER) AS position, line FROM lines
