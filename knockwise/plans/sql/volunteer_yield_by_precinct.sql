-- Volunteer asks made and accepted per mapped precinct.
SELECT x.pctnum, count(*) AS asked, count(*) FILTER (WHERE s.response = 'Yes') AS yes,
       (count(*) FILTER (WHERE s.response = 'Yes'))::DOUBLE / count(*) AS yes_rate
FROM survey_responses s
JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
WHERE s.question = '2025 Volunteer Ask' AND x.pctnum IS NOT NULL
GROUP BY x.pctnum
