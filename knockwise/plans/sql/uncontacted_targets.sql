-- Likely in-state voters never tried, per precinct.
WITH members AS (
  SELECT DISTINCT r.person_id, x.pctnum
  FROM registrations r JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE r.state = 'AZ' AND x.pctnum IS NOT NULL
),
scores AS (
  SELECT person_id, max(propensity) AS propensity FROM person_attributes
  WHERE propensity IS NOT NULL GROUP BY person_id
)
SELECT m.person_id, m.pctnum, s.propensity
FROM members m JOIN scores s ON m.person_id = s.person_id
WHERE s.propensity >= 60
  AND NOT EXISTS (SELECT 1 FROM canvass_results c WHERE c.person_id = m.person_id)
