-- Precinct-days with a conversation in district 7, from one pass over the placed canvass rows.
SELECT pctnum, talks AS canvassed, if(day IS NULL, NULL, tries) AS attempted,
       if(day IS NULL, NULL, if(day > DATE '2025-07-15', 'post-primary', 'pre-primary')) AS campaign_phase,
       county, geometry
FROM (
  SELECT x.pctnum, v.contact_date AS day, count(*) AS tries, count(*) FILTER (v.result = 'Canvassed') AS talks
  FROM precinct_xwalk x
  JOIN registrations r ON r.precinct_code = x.precinct_code AND r.state = 'AZ'
  JOIN canvass_results v ON v.person_id = r.person_id
  WHERE x.code_system = 'voterfile'
  GROUP BY ALL
)
JOIN precinct_geo USING (pctnum)
WHERE district = 7 AND talks > 0
