-- Success rate by visit-day number.
WITH days AS (
  SELECT person_id, contact_date, bool_or(coalesce(result = 'Canvassed', false)) AS success
  FROM canvass_results WHERE person_id IS NOT NULL AND contact_date IS NOT NULL
  GROUP BY person_id, contact_date
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY contact_date) AS visit_number FROM days
)
SELECT CAST(visit_number AS INTEGER) AS visit_number, count(*) AS people, count(*) FILTER (WHERE success) AS successes,
       (count(*) FILTER (WHERE success))::DOUBLE / count(*) AS success_rate
FROM numbered GROUP BY visit_number
