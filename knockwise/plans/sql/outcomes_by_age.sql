-- Canvass rows by outcome and age band.
SELECT CASE WHEN s.result = 'Canvassed' THEN 'Canvassed' WHEN s.result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result,
       CASE WHEN a.age < 18 THEN 'under 18'
            WHEN a.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN a.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN a.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN a.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN a.age BETWEEN 55 AND 64 THEN '55-64'
            WHEN a.age >= 65 THEN '65+' END AS age_bucket,
       count(s.person_id) AS voters
FROM canvass_results s LEFT JOIN person_attributes a ON s.person_id = a.person_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
