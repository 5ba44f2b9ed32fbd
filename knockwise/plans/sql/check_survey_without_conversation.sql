-- Survey answers of people never recorded with a successful canvass.
SELECT question, count(*) AS row_count, count(DISTINCT person_id) AS people
FROM survey_responses s
WHERE person_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM canvass_results c WHERE c.person_id = s.person_id AND c.result = 'Canvassed')
GROUP BY question
