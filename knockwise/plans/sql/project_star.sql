-- All attribute columns of people who appear in the canvass results.
SELECT a.* FROM person_attributes a
WHERE a.person_id IN (SELECT person_id FROM canvass_results WHERE person_id IS NOT NULL)
