-- One profile row per canvassed person.
SELECT person_id, count(*) AS attempts, count(*) FILTER (WHERE result = 'Canvassed') AS successes,
       count(DISTINCT contact_date) AS contact_days, min(contact_date) AS first_date, max(contact_date) AS last_date,
       count(*) FILTER (WHERE result = 'Canvassed') > 0 AS ever_canvassed
FROM canvass_results WHERE person_id IS NOT NULL GROUP BY person_id
