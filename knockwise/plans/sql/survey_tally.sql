-- Answers per question and relabelled response.
SELECT question,
       CASE response WHEN 'strong support' THEN 'Strong Candidate' WHEN 'lean support' THEN 'Lean Candidate'
            WHEN 'weak support' THEN 'Weak Candidate' WHEN 'no response' THEN 'No Response'
            WHEN 'unsure' THEN 'Undecided' ELSE response END AS response,
       count(person_id) AS responses
FROM survey_responses
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
