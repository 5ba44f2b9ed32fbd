-- Adjacent visit-day pairs per gap length.
WITH days AS (
  SELECT DISTINCT person_id, contact_date FROM canvass_results
  WHERE person_id IS NOT NULL AND contact_date IS NOT NULL
),
gaps AS (
  SELECT CAST(contact_date - lag(contact_date) OVER (PARTITION BY person_id ORDER BY contact_date) AS INTEGER) AS gap_days
  FROM days
)
SELECT gap_days, count(*) AS pairs FROM gaps WHERE gap_days IS NOT NULL GROUP BY gap_days
