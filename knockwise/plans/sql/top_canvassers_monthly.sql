-- Each month's five canvassers with the most walk conversations.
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
),
monthly AS (
  SELECT CAST(date_trunc('month', contacted_at) AS DATE) AS month_start, canvassed_by,
         count(*) FILTER (WHERE success) AS successes, count(*) AS attempts
  FROM walks WHERE canvassed_by IS NOT NULL AND contacted_at IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT month_start,
         CAST(row_number() OVER (PARTITION BY month_start ORDER BY successes DESC, attempts DESC, canvassed_by) AS INTEGER) AS rank,
         canvassed_by, successes, attempts
  FROM monthly
)
SELECT * FROM ranked WHERE rank <= 5
