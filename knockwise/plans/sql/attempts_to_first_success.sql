-- First conversation day per reached person and the days tried before it.
WITH rows AS (
  SELECT * FROM canvass_results WHERE person_id IS NOT NULL AND contact_date IS NOT NULL
),
firsts AS (
  SELECT person_id, min(contact_date) AS first_success_date FROM rows WHERE result = 'Canvassed' GROUP BY person_id
)
SELECT f.person_id, f.first_success_date,
       count(DISTINCT r.contact_date) FILTER (WHERE r.contact_date < f.first_success_date) AS prior_days
FROM firsts f JOIN rows r ON f.person_id = r.person_id
GROUP BY f.person_id, f.first_success_date
