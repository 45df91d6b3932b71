-- Per body style (not NULL, not NA) the ethnicities with the most pairs, ties kept.
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, pair_count FROM (
  SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, count(*) AS pair_count,
         max(count(*)) OVER (PARTITION BY u.VEH_BODY_STYL_ID) AS best
  FROM crash_persons p JOIN crash_units u USING (CRASH_ID)
  GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID) t
WHERE pair_count = best AND VEH_BODY_STYL_ID <> 'NA'
