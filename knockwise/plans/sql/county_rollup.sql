-- Walk attempts and conversations per precinct, per county and overall.
WITH types AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'contact_type'),
results AS (SELECT DISTINCT code_id, code_name FROM crm_codes WHERE code_type = 'result'),
scoped AS (
  SELECT x.pctnum, c.result_id
  FROM contacts c
  JOIN voter_base vb ON c.crm_id = vb.crm_id
  JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
  JOIN types t ON c.contact_type_id = t.code_id
  WHERE x.pctnum IS NOT NULL AND CAST(c.contacted_at AS DATE) > DATE '2025-01-01'
    AND c.canvassed_by IS NOT NULL AND t.code_name = 'Walk'
),
placed AS (
  SELECT s.pctnum, g.county, count(*) AS attempts,
         count(*) FILTER (WHERE r.code_name = 'Canvassed') AS contacts
  FROM scoped s
  LEFT JOIN results r ON s.result_id = r.code_id AND r.code_name = 'Canvassed'
  LEFT JOIN (SELECT DISTINCT pctnum, county FROM precinct_geo) g ON s.pctnum = g.pctnum
  GROUP BY s.pctnum, g.county
)
SELECT 'precinct' AS level, county, pctnum, attempts, contacts FROM placed
UNION ALL
SELECT 'county', county, NULL, CAST(sum(attempts) AS BIGINT), CAST(sum(contacts) AS BIGINT) FROM placed GROUP BY county
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(attempts) AS BIGINT), CAST(sum(contacts) AS BIGINT) FROM placed
