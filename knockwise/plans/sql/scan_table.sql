-- The canvass table as stored.
SELECT person_id, contact_date, result FROM canvass_results
