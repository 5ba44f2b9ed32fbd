-- Attempts, successes and people per ten-point turnout band.
SELECT CAST(least(greatest(floor(a.propensity / 10) * 10, 0), 90) AS INTEGER) AS band_start,
       count(*) AS attempts,
       count(*) FILTER (WHERE s.result = 'Canvassed') AS successes,
       count(DISTINCT s.person_id) AS people
FROM canvass_results s JOIN person_attributes a ON s.person_id = a.person_id
WHERE a.propensity IS NOT NULL
GROUP BY 1
