-- Distinct (household, day) doors per map precinct.
SELECT x.pctnum, count(DISTINCT vb.household_id || '|' || CAST(CAST(c.contacted_at AS DATE) AS VARCHAR)) AS doors
FROM contacts c
JOIN voter_base vb ON c.crm_id = vb.crm_id
JOIN (SELECT * FROM crm_codes WHERE code_type = 'contact_type') t ON c.contact_type_id = t.code_id
JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
WHERE CAST(c.contacted_at AS DATE) > DATE '2025-01-01' AND c.canvassed_by IS NOT NULL AND t.code_name = 'Walk'
  AND (x.pctnum LIKE 'YU%' OR x.pctnum LIKE 'PM%' OR x.pctnum LIKE 'CH%')
GROUP BY x.pctnum
