-- Charge texts spelled in more than one way once outer white space is dropped, inner runs
-- of white space become one blank and ASCII letters are upper-cased.
SELECT normal_charge, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS charge_rows
FROM (
  SELECT translate(regexp_replace(regexp_replace(CHARGE, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_charge,
         CHARGE, count(*) AS n
  FROM crash_charges
  WHERE CHARGE IS NOT NULL
  GROUP BY 1, 2) t
GROUP BY normal_charge
HAVING count(*) > 1
