-- Distinct citation numbers, NULL counting as one value.
SELECT count(*) AS citation_count FROM (SELECT DISTINCT CITATION_NBR FROM crash_charges) t
