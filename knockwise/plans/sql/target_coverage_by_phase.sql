-- Likely-voter targets per precinct and whether they were first reached before or after the primary.
WITH members AS (
  SELECT DISTINCT r.person_id, x.pctnum
  FROM registrations r JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE r.state = 'AZ' AND x.pctnum IS NOT NULL
),
scores AS (
  SELECT person_id FROM person_attributes WHERE propensity IS NOT NULL
  GROUP BY person_id HAVING max(propensity) >= 60
),
reached AS (
  SELECT person_id, min(contact_date) AS first_reached FROM canvass_results
  WHERE result = 'Canvassed' AND contact_date IS NOT NULL GROUP BY person_id
)
SELECT m.pctnum, count(*) AS targets,
       count(*) FILTER (WHERE r.first_reached <= DATE '2025-07-15') AS reached_pre,
       count(*) FILTER (WHERE r.first_reached > DATE '2025-07-15') AS reached_post,
       count(*) FILTER (WHERE r.first_reached IS NULL) AS unreached
FROM members m JOIN scores s ON m.person_id = s.person_id LEFT JOIN reached r ON m.person_id = r.person_id
GROUP BY m.pctnum
