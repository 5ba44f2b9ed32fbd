-- Canvass rows with an id per raw result label.
SELECT result, count(person_id) AS voters FROM canvass_results GROUP BY result
