-- Outcome label of each canvass row; a NULL result stays NULL.
SELECT person_id, contact_date, result,
       CASE WHEN result = 'Canvassed' THEN 'Canvassed' WHEN result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result
FROM canvass_results
