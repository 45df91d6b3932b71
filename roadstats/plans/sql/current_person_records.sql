-- The latest version of each person record (CRASH_ID, UNIT_NBR, PRSN_NBR); copies collapse,
-- equal report times are told apart by the other columns, larger first, NULL last.
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_AIRBAG_ID,
       DEATH_CNT, TOT_INJRY_CNT, DRVR_LIC_TYPE_ID, DRVR_LIC_STATE_ID, DRVR_ZIP, timezone('UTC', RPT_TS) AS RPT_TS
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR
           ORDER BY RPT_TS DESC, PRSN_TYPE_ID DESC NULLS LAST, PRSN_GNDR_ID DESC NULLS LAST,
                    PRSN_ETHNICITY_ID DESC NULLS LAST, PRSN_AIRBAG_ID DESC NULLS LAST,
                    DEATH_CNT DESC NULLS LAST, TOT_INJRY_CNT DESC NULLS LAST,
                    DRVR_LIC_TYPE_ID DESC NULLS LAST, DRVR_LIC_STATE_ID DESC NULLS LAST,
                    DRVR_ZIP DESC NULLS LAST) AS version_rank
  FROM crash_persons
  WHERE CRASH_ID IS DISTINCT FROM 99999999) t
WHERE version_rank = 1
UNION ALL
-- Rows that could not be linked to a crash: each distinct one stays.
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_TYPE_ID, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, PRSN_AIRBAG_ID,
       DEATH_CNT, TOT_INJRY_CNT, DRVR_LIC_TYPE_ID, DRVR_LIC_STATE_ID, DRVR_ZIP, timezone('UTC', RPT_TS) AS RPT_TS
FROM crash_persons
WHERE CRASH_ID = 99999999
