-- Canvass rows per outcome and month.
SELECT CASE WHEN result = 'Canvassed' THEN 'Canvassed' WHEN result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result,
       strftime(contact_date, '%Y-%m') AS month, count(person_id) AS voters
FROM canvass_results GROUP BY 1, 2
