-- Canvass rows by outcome and relabelled race.
SELECT CASE WHEN s.result = 'Canvassed' THEN 'Canvassed' WHEN s.result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result,
       CASE WHEN a.race IS NULL OR a.race = 'unknown' THEN 'Unknown'
            WHEN a.race = 'asian' THEN 'AAPI'
            WHEN a.race = 'black' THEN 'Black'
            WHEN a.race = 'caucasian' THEN 'White'
            WHEN a.race = 'hispanic' THEN 'Latinx'
            WHEN a.race = 'nativeAmerican' THEN 'Native American'
            ELSE a.race END AS race,
       count(s.person_id) AS voters
FROM canvass_results s LEFT JOIN person_attributes a ON s.person_id = a.person_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
