WITH judged AS (
  SELECT 'crash_persons' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_AIRBAG_ID,
           DEATH_CNT, TOT_INJRY_CNT, DRVR_LIC_TYPE_ID, DRVR_LIC_STATE_ID, DRVR_ZIP, RPT_TS) > 1 AS repeated,
         RPT_TS < max(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR) AS outdated,
         NOT EXISTS (
           SELECT 1 FROM crash_units u
           WHERE u.CRASH_ID = t.CRASH_ID AND (t.UNIT_NBR IS NULL OR u.UNIT_NBR = t.UNIT_NBR)) AS orphan
  FROM crash_persons t
  UNION ALL
  SELECT 'crash_units' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID, VEH_HNR_FL, VEH_DMAG_SCL_1_ID,
           FIN_RESP_PROOF_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, RPT_TS) > 1 AS repeated,
         RPT_TS < max(RPT_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR) AS outdated,
         FALSE AS orphan
  FROM crash_units t
  UNION ALL
  SELECT 'crash_charges' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR, RPT_TS) > 1 AS repeated,
         NULL AS outdated,
         NOT EXISTS (
           SELECT 1 FROM crash_units u
           WHERE u.CRASH_ID = t.CRASH_ID AND (t.UNIT_NBR IS NULL OR u.UNIT_NBR = t.UNIT_NBR)) AS orphan
  FROM crash_charges t
  UNION ALL
  SELECT 'crash_damages' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, DAMAGED_PROPERTY) > 1 AS repeated,
         NULL AS outdated,
         NOT EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = t.CRASH_ID) AS orphan
  FROM crash_damages t
  UNION ALL
  SELECT 'licence_endorsements' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, DRVR_LIC_ENDORS_ID) > 1 AS repeated,
         NULL AS outdated,
         NOT EXISTS (
           SELECT 1 FROM crash_units u
           WHERE u.CRASH_ID = t.CRASH_ID AND (t.UNIT_NBR IS NULL OR u.UNIT_NBR = t.UNIT_NBR)) AS orphan
  FROM licence_endorsements t
  UNION ALL
  SELECT 'licence_restrictions' AS table_name, CRASH_ID = 99999999 AS unlinked,
         row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, DRVR_LIC_RESTRIC_ID) > 1 AS repeated,
         NULL AS outdated,
         NOT EXISTS (
           SELECT 1 FROM crash_units u
           WHERE u.CRASH_ID = t.CRASH_ID AND (t.UNIT_NBR IS NULL OR u.UNIT_NBR = t.UNIT_NBR)) AS orphan
  FROM licence_restrictions t)
SELECT table_name, count(*) AS table_rows, count(*) FILTER (repeated) AS repeated_rows,
       count(*) FILTER (unlinked) AS unlinked_rows,
       CASE WHEN table_name IN ('crash_persons', 'crash_units')
            THEN count(*) FILTER (outdated AND NOT unlinked) END AS outdated_rows,
       count(*) FILTER (orphan AND NOT unlinked) AS orphan_rows,
       count(*) FILTER (repeated OR unlinked OR outdated OR orphan) AS flagged_rows
FROM judged GROUP BY table_name
