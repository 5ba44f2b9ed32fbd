-- Candidate support answer counts per mapped precinct.
SELECT x.pctnum,
       count(*) FILTER (WHERE s.response = 'strong support') AS strong,
       count(*) FILTER (WHERE s.response = 'lean support') AS lean,
       count(*) FILTER (WHERE s.response = 'weak support') AS weak,
       count(*) FILTER (WHERE s.response IN ('unsure', 'Undecided')) AS undecided,
       count(*) FILTER (WHERE s.response = 'oppose') AS oppose,
       count(*) FILTER (WHERE s.response IS NULL OR s.response NOT IN
                        ('strong support', 'lean support', 'weak support', 'unsure', 'Undecided', 'oppose')) AS other,
       count(*) AS total,
       (count(*) FILTER (WHERE s.response IN ('strong support', 'lean support')))::DOUBLE / count(*) AS support_share
FROM survey_responses s
JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
WHERE s.question = 'Candidate Support' AND x.pctnum IS NOT NULL
GROUP BY x.pctnum
