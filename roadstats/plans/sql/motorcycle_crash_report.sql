-- The labelled one-line report of the motorcycle crash count.
SELECT 'Analysis 2: Count of two-wheelers booked for crashes: ' || CAST(count(*) AS VARCHAR) AS line
FROM (SELECT DISTINCT CRASH_ID FROM crash_units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%') t
