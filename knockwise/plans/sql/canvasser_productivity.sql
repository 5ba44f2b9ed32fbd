-- Walk attempts, successes, doors, active days and success rate per canvasser.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY modified_at DESC) AS rn FROM contacts)
  WHERE rn = 1
),
types AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'contact_type'),
results AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'result'),
walks AS (
  SELECT cur.*, CAST(contacted_at AS DATE) AS day,
         EXISTS (SELECT 1 FROM results r WHERE r.code_id = cur.result_id AND r.code_name = 'Canvassed') AS success
  FROM cur
  WHERE EXISTS (SELECT 1 FROM types t WHERE t.code_id = cur.contact_type_id AND t.code_name = 'Walk')
)
SELECT w.canvassed_by, count(*) AS attempts, count(*) FILTER (WHERE w.success) AS successes,
       (SELECT count(DISTINCT vb.household_id || '|' || CAST(w2.day AS VARCHAR))
        FROM walks w2 JOIN voter_base vb ON w2.crm_id = vb.crm_id
        WHERE w2.canvassed_by = w.canvassed_by AND w2.day IS NOT NULL) AS doors,
       count(DISTINCT w.day) AS active_days,
       (count(*) FILTER (WHERE w.success))::DOUBLE / count(*) AS success_rate
FROM walks w
WHERE w.canvassed_by IS NOT NULL
GROUP BY w.canvassed_by
