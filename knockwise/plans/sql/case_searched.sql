-- Support level of each candidate-support answer.
SELECT person_id, response,
       CASE WHEN response IN ('strong support', 'lean support') THEN 'support'
            WHEN response = 'weak support' THEN 'soft' WHEN response = 'oppose' THEN 'oppose' END AS support_level
FROM survey_responses WHERE question = 'Candidate Support'
