-- People registered in several states or with several in-state rows.
SELECT person_id, count(DISTINCT state) AS states, count(*) FILTER (WHERE state = 'AZ') AS instate_rows
FROM registrations GROUP BY person_id
HAVING count(DISTINCT state) > 1 OR count(*) FILTER (WHERE state = 'AZ') > 1
