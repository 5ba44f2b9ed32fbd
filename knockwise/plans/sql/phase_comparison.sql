-- Attempts and successes per precinct before and after the primary.
WITH base AS (
  SELECT s.contact_date, s.result, x.pctnum
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  LEFT JOIN (SELECT precinct_code, pctnum FROM precinct_xwalk WHERE code_system = 'voterfile') x
    ON r.precinct_code = x.precinct_code
)
SELECT pctnum,
       count(*) FILTER (WHERE contact_date <= DATE '2025-07-15') AS pre_attempted,
       count(*) FILTER (WHERE contact_date <= DATE '2025-07-15' AND result = 'Canvassed') AS pre_canvassed,
       count(*) FILTER (WHERE contact_date > DATE '2025-07-15') AS post_attempted,
       count(*) FILTER (WHERE contact_date > DATE '2025-07-15' AND result = 'Canvassed') AS post_canvassed,
       count(*) FILTER (WHERE contact_date IS NULL) AS undated_rows
FROM base GROUP BY pctnum
