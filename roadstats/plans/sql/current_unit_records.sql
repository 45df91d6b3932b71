-- The latest version of each vehicle record (CRASH_ID, UNIT_NBR); copies collapse,
-- equal report times are told apart by the other columns, larger first, NULL last.
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID, VEH_HNR_FL, VEH_DMAG_SCL_1_ID,
       FIN_RESP_PROOF_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, timezone('UTC', RPT_TS) AS RPT_TS
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY CRASH_ID, UNIT_NBR
           ORDER BY RPT_TS DESC, VEH_MAKE_ID DESC NULLS LAST, VEH_BODY_STYL_ID DESC NULLS LAST,
                    VEH_COLOR_ID DESC NULLS LAST, VEH_HNR_FL DESC NULLS LAST,
                    VEH_DMAG_SCL_1_ID DESC NULLS LAST, FIN_RESP_PROOF_ID DESC NULLS LAST,
                    CONTRIB_FACTR_1_ID DESC NULLS LAST, CONTRIB_FACTR_2_ID DESC NULLS LAST) AS version_rank
  FROM crash_units
  WHERE CRASH_ID IS DISTINCT FROM 99999999) t
WHERE version_rank = 1
UNION ALL
-- Rows that could not be linked to a crash: each distinct one stays.
SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID, VEH_COLOR_ID, VEH_HNR_FL, VEH_DMAG_SCL_1_ID,
       FIN_RESP_PROOF_ID, CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, timezone('UTC', RPT_TS) AS RPT_TS
FROM crash_units
WHERE CRASH_ID = 99999999
