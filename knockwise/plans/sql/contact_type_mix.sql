-- Weekly contact volume and successes per contact channel.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY modified_at DESC) AS rn FROM contacts)
  WHERE rn = 1 AND contacted_at IS NOT NULL
),
types AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'contact_type'),
results AS (SELECT DISTINCT code_id FROM crm_codes WHERE code_type = 'result' AND code_name = 'Canvassed')
SELECT CAST(date_trunc('week', cur.contacted_at) AS DATE) AS week_start, t.code_name AS contact_type,
       count(*) AS attempts, count(r.code_id) AS successes
FROM cur
LEFT JOIN types t ON cur.contact_type_id = t.code_id
LEFT JOIN results r ON cur.result_id = r.code_id
GROUP BY 1, 2
