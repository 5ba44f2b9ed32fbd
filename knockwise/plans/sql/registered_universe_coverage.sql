-- Registered, tried and reached people per precinct.
WITH members AS (
  SELECT DISTINCT r.person_id, x.pctnum
  FROM registrations r JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE r.state = 'AZ' AND x.pctnum IS NOT NULL
),
tried AS (
  SELECT person_id, bool_or(coalesce(result = 'Canvassed', false)) AS reached
  FROM canvass_results WHERE person_id IS NOT NULL GROUP BY person_id
)
SELECT m.pctnum, count(*) AS registered, count(t.person_id) AS attempted_people,
       count(*) FILTER (WHERE t.reached) AS canvassed_people,
       count(t.person_id)::DOUBLE / count(*) AS coverage
FROM members m LEFT JOIN tried t ON m.person_id = t.person_id
GROUP BY m.pctnum
