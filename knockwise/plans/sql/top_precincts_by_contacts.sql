-- Ten precincts with the most successful walk conversations.
WITH types AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'contact_type'),
results AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'result'),
per AS (
  SELECT x.pctnum, count(*) AS contacts
  FROM contacts c
  JOIN voter_base vb ON c.crm_id = vb.crm_id
  JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
  JOIN types t ON c.contact_type_id = t.code_id
  JOIN results r ON c.result_id = r.code_id
  WHERE x.pctnum IS NOT NULL AND CAST(c.contacted_at AS DATE) > DATE '2025-01-01'
    AND c.canvassed_by IS NOT NULL AND t.code_name = 'Walk' AND r.code_name = 'Canvassed'
  GROUP BY x.pctnum
)
SELECT CAST(row_number() OVER (ORDER BY contacts DESC, pctnum) AS INTEGER) AS rank, pctnum, contacts
FROM per ORDER BY contacts DESC, pctnum LIMIT 10
