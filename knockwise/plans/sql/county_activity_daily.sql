-- Attempts, conversations and distinct doors per county and day.
WITH base AS (
  SELECT s.person_id, s.contact_date, s.result, g.county
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  JOIN (SELECT DISTINCT pctnum, county FROM precinct_geo) g ON x.pctnum = g.pctnum
  WHERE s.contact_date IS NOT NULL
),
counts AS (
  SELECT county, contact_date, count(*) AS attempted, count(*) FILTER (WHERE result = 'Canvassed') AS canvassed
  FROM base GROUP BY county, contact_date
),
doors AS (
  SELECT b.county, b.contact_date, count(DISTINCT p.address_line1) AS doors_attempted,
         count(DISTINCT CASE WHEN b.result = 'Canvassed' THEN p.address_line1 END) AS doors_canvassed
  FROM base b LEFT JOIN persons p ON b.person_id = p.person_id
  GROUP BY b.county, b.contact_date
)
SELECT c.county, c.contact_date, c.attempted, c.canvassed, d.doors_attempted, d.doors_canvassed
FROM counts c JOIN doors d ON c.county = d.county AND c.contact_date = d.contact_date
