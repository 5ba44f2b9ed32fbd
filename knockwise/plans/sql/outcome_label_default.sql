-- Outcome label of each canvass row; a NULL result is 'Not Canvassed'.
SELECT person_id, contact_date, result,
       CASE WHEN result = 'Canvassed' THEN 'Canvassed' ELSE 'Not Canvassed' END AS canvass_result
FROM canvass_results
