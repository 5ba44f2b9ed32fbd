-- Walk attempts, successes and first and last contact time per canvasser and day.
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
SELECT canvassed_by, day AS contact_date, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       min(contacted_at) AS first_contact_at, max(contacted_at) AS last_contact_at,
       epoch_us(max(contacted_at) - min(contacted_at)) / 3600000000.0 AS span_hours
FROM walks
WHERE canvassed_by IS NOT NULL AND contacted_at IS NOT NULL
GROUP BY canvassed_by, day
