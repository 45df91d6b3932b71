-- Crashes with an insured vehicle damaged above level 4 and a damage row without property.
SELECT DISTINCT CRASH_ID FROM crash_units
WHERE FIN_RESP_PROOF_ID = 'Y'
  AND TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS HUGEINT) > 4
  AND CRASH_ID IN (SELECT CRASH_ID FROM crash_damages WHERE DAMAGED_PROPERTY IS NULL)
