-- Walks per precinct with a conversation, from one pass; a repeated dictionary row counts again.
WITH codes AS (
  SELECT code_id, count(*) FILTER (code_type = 'contact_type' AND code_name = 'Walk') AS walk,
         count(*) FILTER (code_type = 'result' AND code_name = 'Canvassed') AS talk
  FROM crm_codes GROUP BY code_id
),
walks AS (
  SELECT x.pctnum, sum(kind.walk)::BIGINT AS attempts,
         count(DISTINCT v.household_id || ' on ' || c.contacted_at::DATE) AS doors,
         sum(kind.walk * coalesce(outcome.talk, 0))::BIGINT AS contacts
  FROM contacts c
  JOIN codes kind ON kind.code_id = c.contact_type_id AND kind.walk > 0
  LEFT JOIN codes outcome ON outcome.code_id = c.result_id
  JOIN voter_base v ON v.crm_id = c.crm_id
  JOIN precinct_xwalk x ON x.precinct_code = v.precinct_code AND x.code_system = 'crm'
  WHERE c.canvassed_by IS NOT NULL AND c.contacted_at::DATE > DATE '2025-01-01' AND left(x.pctnum, 2) IN ('YU', 'PM', 'CH')
  GROUP BY x.pctnum
)
SELECT geometry, pctnum, county, attempts, doors, contacts
FROM walks JOIN precinct_geo USING (pctnum)
WHERE contacts > 0
