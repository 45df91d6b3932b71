-- Distinct crashes with a vehicle whose body style contains MOTORCYCLE.
SELECT count(*) AS crash_count
FROM (SELECT DISTINCT CRASH_ID FROM crash_units
      WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%') t
