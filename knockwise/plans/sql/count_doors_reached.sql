-- Distinct (household, day) doors with a conversation per map precinct.
WITH scoped AS (
  SELECT c.result_id, CAST(c.contacted_at AS DATE) AS day, vb.household_id, x.pctnum
  FROM contacts c
  JOIN voter_base vb ON c.crm_id = vb.crm_id
  JOIN (SELECT * FROM crm_codes WHERE code_type = 'contact_type') t ON c.contact_type_id = t.code_id
  JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
  WHERE CAST(c.contacted_at AS DATE) > DATE '2025-01-01' AND c.canvassed_by IS NOT NULL AND t.code_name = 'Walk'
    AND (x.pctnum LIKE 'YU%' OR x.pctnum LIKE 'PM%' OR x.pctnum LIKE 'CH%')
)
SELECT s.pctnum,
       count(DISTINCT CASE WHEN EXISTS (SELECT 1 FROM crm_codes r WHERE r.code_type = 'result'
                                        AND r.code_id = s.result_id AND r.code_name = 'Canvassed')
                           THEN s.household_id || '|' || CAST(s.day AS VARCHAR) END) AS doors_reached
FROM scoped s GROUP BY s.pctnum
