-- Distinct (crash, vehicle number) pairs with a charge row.
SELECT DISTINCT CRASH_ID, UNIT_NBR FROM crash_charges
