-- Full funnel per (pctnum, contact_date); NULL is a value of either key.
WITH base AS (
  SELECT s.person_id, s.contact_date, s.result, x.pctnum
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  LEFT JOIN (SELECT precinct_code, pctnum FROM precinct_xwalk WHERE code_system = 'voterfile') x
    ON r.precinct_code = x.precinct_code
),
counts AS (
  SELECT pctnum, contact_date, count(*) AS attempted,
         count(*) FILTER (WHERE result = 'Canvassed') AS canvassed
  FROM base GROUP BY pctnum, contact_date
),
doors AS (
  SELECT b.pctnum, b.contact_date,
         count(DISTINCT p.address_line1) AS doors_attempted,
         count(DISTINCT CASE WHEN b.result = 'Canvassed' THEN p.address_line1 END) AS doors_canvassed
  FROM base b LEFT JOIN persons p ON b.person_id = p.person_id
  GROUP BY b.pctnum, b.contact_date
)
SELECT c.pctnum, c.contact_date,
       CASE WHEN c.contact_date <= DATE '2025-07-15' THEN 'pre-primary'
            WHEN c.contact_date > DATE '2025-07-15' THEN 'post-primary' END AS campaign_phase,
       c.attempted, c.canvassed, d.doors_attempted, d.doors_canvassed
FROM counts c
JOIN doors d ON c.pctnum IS NOT DISTINCT FROM d.pctnum AND c.contact_date IS NOT DISTINCT FROM d.contact_date
