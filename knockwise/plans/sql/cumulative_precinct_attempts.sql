-- Daily and running attempts and successes per mapped precinct.
WITH base AS (
  SELECT s.contact_date, s.result, x.pctnum
  FROM canvass_results s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  WHERE x.pctnum IS NOT NULL AND s.contact_date IS NOT NULL
),
daily AS (
  SELECT pctnum, contact_date, count(*) AS attempted,
         count(*) FILTER (WHERE result = 'Canvassed') AS canvassed
  FROM base GROUP BY pctnum, contact_date
)
SELECT pctnum, contact_date, attempted, canvassed,
       CAST(sum(attempted) OVER (PARTITION BY pctnum ORDER BY contact_date) AS BIGINT) AS cum_attempted,
       CAST(sum(canvassed) OVER (PARTITION BY pctnum ORDER BY contact_date) AS BIGINT) AS cum_canvassed
FROM daily
