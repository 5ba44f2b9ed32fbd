-- Precinct-days with a conversation, from one pass over the placed canvass rows.
-- Attempts and doors of an unknown precinct or day stay unknown.
WITH homes AS (SELECT person_id, list(address_line1) AS streets FROM persons GROUP BY person_id),
days AS (
  SELECT x.pctnum, v.contact_date AS day, x.pctnum || v.contact_date IS NOT NULL AS known,
         count(*) AS tries, count(*) FILTER (v.result = 'Canvassed') AS talks,
         len(list_distinct(flatten(list(h.streets)))) AS doors,
         len(list_distinct(flatten(list(h.streets) FILTER (v.result = 'Canvassed')))) AS talked_doors
  FROM canvass_results v
  JOIN registrations r ON r.person_id = v.person_id AND r.state = 'AZ'
  LEFT JOIN precinct_xwalk x ON x.precinct_code = r.precinct_code AND x.code_system = 'voterfile'
  LEFT JOIN homes h ON h.person_id = v.person_id
  GROUP BY ALL
  HAVING talks > 0
)
SELECT pctnum, talks AS canvassed, if(known, tries, NULL) AS attempted,
       if(known, doors, NULL) AS doors_attempted, if(known, talked_doors, NULL) AS doors_canvassed,
       if(day IS NULL, NULL, if(day > DATE '2025-07-15', 'post-primary', 'pre-primary')) AS campaign_phase,
       county, geometry
FROM days LEFT JOIN precinct_geo USING (pctnum)
