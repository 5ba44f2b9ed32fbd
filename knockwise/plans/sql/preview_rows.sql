-- First five canvass rows by day, id and result, NULLs first.
SELECT person_id, contact_date, result FROM canvass_results
ORDER BY contact_date NULLS FIRST, person_id NULLS FIRST, result NULLS FIRST
LIMIT 5
