-- Daily attempts, successes, people and the running total of successes.
WITH daily AS (
  SELECT contact_date, count(*) AS attempts, count(*) FILTER (WHERE result = 'Canvassed') AS successes,
         count(DISTINCT person_id) AS people
  FROM canvass_results WHERE contact_date IS NOT NULL GROUP BY contact_date
)
SELECT *, CAST(sum(successes) OVER (ORDER BY contact_date) AS BIGINT) AS cumulative_successes FROM daily
