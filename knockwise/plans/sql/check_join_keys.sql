-- Canvass rows that cannot reach the voter file, by first failing reason.
WITH flagged AS (
  SELECT s.person_id,
         CASE WHEN s.person_id IS NULL THEN 'null_id'
              WHEN NOT EXISTS (SELECT 1 FROM persons p WHERE p.person_id = s.person_id) THEN 'not_in_voter_file'
              WHEN NOT EXISTS (SELECT 1 FROM registrations r WHERE r.person_id = s.person_id AND r.state = 'AZ')
                THEN 'no_instate_registration' END AS reason
  FROM canvass_results s
),
reasons AS (SELECT * FROM (VALUES ('null_id'), ('not_in_voter_file'), ('no_instate_registration')) AS t(reason))
SELECT r.reason, count(f.reason) AS row_count, count(DISTINCT f.person_id) AS distinct_ids
FROM reasons r LEFT JOIN flagged f ON r.reason = f.reason
GROUP BY r.reason
