-- Attempts per mapped precinct with county and shape.
WITH per AS (
  SELECT x.pctnum, count(*) AS attempted
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE x.pctnum IS NOT NULL
  GROUP BY x.pctnum
)
SELECT p.pctnum, p.attempted, g.county, g.geometry FROM per p LEFT JOIN precinct_geo g ON p.pctnum = g.pctnum
