-- Canvass rows by outcome and gender.
SELECT CASE WHEN s.result = 'Canvassed' THEN 'Canvassed' WHEN s.result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result,
       CASE WHEN a.gender IN ('male', 'female') THEN a.gender ELSE 'unknown' END AS gender,
       count(s.person_id) AS voters
FROM canvass_results s LEFT JOIN person_attributes a ON s.person_id = a.person_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
