-- Canvass rows per result and day, sorted with NULLs first.
SELECT result, contact_date, count(person_id) AS voters FROM canvass_results
GROUP BY result, contact_date ORDER BY result NULLS FIRST, contact_date NULLS FIRST
