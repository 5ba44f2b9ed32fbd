-- Relabelled candidate support answers by age band.
SELECT CASE WHEN a.age < 18 THEN 'under 18'
            WHEN a.age BETWEEN 18 AND 24 THEN '18-24'
            WHEN a.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN a.age BETWEEN 35 AND 44 THEN '35-44'
            WHEN a.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN a.age BETWEEN 55 AND 64 THEN '55-64'
            WHEN a.age >= 65 THEN '65+' END AS age_bucket,
       CASE r.response WHEN 'strong support' THEN 'Strong Candidate' WHEN 'lean support' THEN 'Lean Candidate'
            WHEN 'weak support' THEN 'Weak Candidate' WHEN 'no response' THEN 'No Response'
            WHEN 'unsure' THEN 'Undecided' ELSE r.response END AS response,
       count(r.person_id) AS responses
FROM survey_responses r LEFT JOIN person_attributes a ON r.person_id = a.person_id
WHERE r.question = 'Candidate Support'
GROUP BY 1, 2
