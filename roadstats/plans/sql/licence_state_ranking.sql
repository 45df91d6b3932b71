-- Every licensing state by person rows, numbered 1..n; ties by state, NULL last.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, DRVR_LIC_STATE_ID NULLS LAST) AS INTEGER) AS position,
       DRVR_LIC_STATE_ID, count(*) AS person_rows
FROM crash_persons GROUP BY DRVR_LIC_STATE_ID
