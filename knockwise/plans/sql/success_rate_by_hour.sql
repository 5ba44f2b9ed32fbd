-- Walk success rate by weekday (1 = Monday) and hour, date-only entries excluded.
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
SELECT CAST(isodow(contacted_at) AS INTEGER) AS weekday, CAST(hour(contacted_at) AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       (count(*) FILTER (WHERE success))::DOUBLE / count(*) AS success_rate
FROM walks
WHERE contacted_at IS NOT NULL AND contacted_at <> CAST(day AS TIMESTAMP)
GROUP BY 1, 2
