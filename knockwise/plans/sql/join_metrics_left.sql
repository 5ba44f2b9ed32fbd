-- Precinct-day successes with attempts lined up on equal keys.
WITH base AS (
  SELECT s.person_id, s.contact_date, s.result, x.pctnum
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  LEFT JOIN (SELECT precinct_code, pctnum FROM precinct_xwalk WHERE code_system = 'voterfile') x
    ON r.precinct_code = x.precinct_code
),
canvassed AS (SELECT pctnum, contact_date, count(*) AS canvassed FROM base WHERE result = 'Canvassed' GROUP BY ALL),
attempted AS (SELECT pctnum, contact_date, count(*) AS attempted FROM base GROUP BY ALL)
SELECT c.pctnum, c.contact_date, c.canvassed, a.attempted
FROM canvassed c LEFT JOIN attempted a ON c.pctnum = a.pctnum AND c.contact_date = a.contact_date
