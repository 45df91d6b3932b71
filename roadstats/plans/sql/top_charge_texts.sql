-- The 10 commonest charge texts, exact text.
SELECT position, CHARGE, charge_rows FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CHARGE NULLS LAST) AS INTEGER) AS position,
         CHARGE, count(*) AS charge_rows
  FROM crash_charges GROUP BY CHARGE) t
WHERE position <= 10
