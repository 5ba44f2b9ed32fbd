-- Canvass rows per raw turnout score.
SELECT a.propensity, count(s.person_id) AS voters
FROM canvass_results s JOIN person_attributes a ON s.person_id = a.person_id
WHERE a.propensity IS NOT NULL
GROUP BY a.propensity
ORDER BY a.propensity
