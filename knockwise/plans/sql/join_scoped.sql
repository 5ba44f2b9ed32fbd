-- Canvass rows with the person's in-state registrations.
SELECT s.person_id, s.contact_date, s.result, r.precinct_code
FROM canvass_results s JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
