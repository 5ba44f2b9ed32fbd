-- Canvass rows with each attribute row of the person, unmatched kept.
SELECT s.person_id, s.contact_date, s.result, a.age, a.gender, a.race
FROM canvass_results s LEFT JOIN person_attributes a ON s.person_id = a.person_id
