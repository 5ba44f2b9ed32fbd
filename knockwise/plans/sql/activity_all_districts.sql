-- District map layer for every district with a non-NULL district number.
WITH base AS (
  SELECT s.person_id, s.contact_date, s.result, x.pctnum
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  LEFT JOIN (SELECT precinct_code, pctnum FROM precinct_xwalk WHERE code_system = 'voterfile') x
    ON r.precinct_code = x.precinct_code
),
canvassed AS (
  SELECT pctnum, contact_date, count(person_id) AS canvassed
  FROM base WHERE result = 'Canvassed' GROUP BY pctnum, contact_date
),
attempted AS (
  SELECT pctnum, contact_date, count(person_id) AS attempted FROM base GROUP BY pctnum, contact_date
)
SELECT g.district, c.pctnum, c.canvassed, a.attempted,
       CASE WHEN c.contact_date <= DATE '2025-07-15' THEN 'pre-primary'
            WHEN c.contact_date > DATE '2025-07-15' THEN 'post-primary' END AS campaign_phase,
       g.county, g.geometry
FROM canvassed c
LEFT JOIN attempted a ON c.pctnum = a.pctnum AND c.contact_date = a.contact_date
JOIN precinct_geo g ON c.pctnum = g.pctnum
WHERE g.district IS NOT NULL
