-- Attempts and successes per day.
SELECT contact_date, count(person_id) AS attempted,
       count(CASE WHEN result = 'Canvassed' THEN person_id END) AS canvassed
FROM canvass_results GROUP BY contact_date
