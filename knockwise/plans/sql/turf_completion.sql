-- Registered households per precinct, and how many were knocked and reached.
WITH members AS (
  SELECT DISTINCT r.person_id, x.pctnum
  FROM registrations r JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE r.state = 'AZ' AND x.pctnum IS NOT NULL
),
homes AS (
  SELECT DISTINCT person_id, 'A|' || a || '|' || c AS home FROM (
    SELECT person_id,
           upper(trim(regexp_replace(address_line1, '\s+', ' ', 'g'))) AS a,
           upper(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS c
    FROM persons)
  WHERE length(a) > 0 AND length(c) > 0
),
tried AS (
  SELECT person_id, bool_or(coalesce(result = 'Canvassed', false)) AS reached
  FROM canvass_results WHERE person_id IS NOT NULL GROUP BY person_id
),
per_home AS (
  SELECT m.pctnum, h.home, count(t.person_id) AS tried, bool_or(t.reached) AS reached
  FROM members m JOIN homes h ON m.person_id = h.person_id LEFT JOIN tried t ON m.person_id = t.person_id
  GROUP BY m.pctnum, h.home
)
SELECT pctnum, count(*) AS households, count(*) FILTER (WHERE tried > 0) AS knocked,
       count(*) FILTER (WHERE reached) AS reached,
       (count(*) FILTER (WHERE tried > 0))::DOUBLE / count(*) AS knocked_share,
       (count(*) FILTER (WHERE reached))::DOUBLE / count(*) AS reached_share
FROM per_home GROUP BY pctnum
