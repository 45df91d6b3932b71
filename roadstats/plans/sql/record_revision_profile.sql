-- Per table and UTC month of first report: records, their rows, records reported at more
-- than one time, the longest first-to-last report span in whole days, and the rows that
-- could not be linked to a crash.
WITH reports AS (
  SELECT 'crash_persons' AS table_name, CRASH_ID, UNIT_NBR, PRSN_NBR, RPT_TS FROM crash_persons
  UNION ALL SELECT 'crash_units', CRASH_ID, UNIT_NBR, NULL, RPT_TS FROM crash_units),
records AS (
  SELECT table_name, min(RPT_TS) AS first, max(RPT_TS) AS last,
         count(DISTINCT RPT_TS) AS versions, count(*) AS copies, 0 AS unlinked
  FROM reports WHERE CRASH_ID IS DISTINCT FROM 99999999
  GROUP BY table_name, CRASH_ID, UNIT_NBR, PRSN_NBR
  UNION ALL
  SELECT table_name, RPT_TS, NULL, 0, 0, 1 FROM reports WHERE CRASH_ID = 99999999)
SELECT table_name,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(epoch_us(first) / 86400000000) AS INTEGER)) AS DATE)
         AS first_report_month,
       CAST(count(*) FILTER (WHERE unlinked = 0) AS BIGINT) AS records,
       CAST(sum(copies) AS BIGINT) AS record_rows,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS revised_records,
       CAST(max((epoch_us(last) - epoch_us(first)) // 86400000000) AS BIGINT) AS max_revision_days,
       CAST(sum(unlinked) AS BIGINT) AS unlinked_rows
FROM records
GROUP BY 1, 2
