-- Door knocks, walk contacts and conversations per household.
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
SELECT vb.household_id, count(DISTINCT w.day) AS doors, count(DISTINCT w.contact_id) AS contacts,
       count(DISTINCT CASE WHEN w.success THEN w.contact_id END) AS successes,
       count(DISTINCT CASE WHEN w.success THEN w.crm_id END) AS people_reached,
       min(w.day) AS first_day, max(w.day) AS last_day
FROM walks w JOIN voter_base vb ON w.crm_id = vb.crm_id
WHERE w.contacted_at IS NOT NULL AND vb.household_id IS NOT NULL
GROUP BY vb.household_id
