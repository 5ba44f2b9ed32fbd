-- Canvass rows placed in precincts; unmapped codes keep a NULL precinct.
SELECT s.person_id, s.contact_date, s.result, x.pctnum
FROM canvass_results s
JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
LEFT JOIN (SELECT precinct_code, pctnum FROM precinct_xwalk WHERE code_system = 'voterfile') x
  ON r.precinct_code = x.precinct_code
