-- Successful walk conversations with names and every note of the voter.
SELECT DISTINCT CAST(c.contacted_at AS DATE) AS contact_date, c.crm_id, vb.first_name, vb.last_name, vb.city,
       n.note_text, c.canvassed_by
FROM contacts c
JOIN voter_base vb ON c.crm_id = vb.crm_id
JOIN (SELECT * FROM crm_codes WHERE code_type = 'contact_type') t ON c.contact_type_id = t.code_id
JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
LEFT JOIN notes n ON c.crm_id = n.crm_id
JOIN (SELECT * FROM crm_codes WHERE code_type = 'result') r ON c.result_id = r.code_id
WHERE CAST(c.contacted_at AS DATE) > DATE '2025-01-01' AND c.canvassed_by IS NOT NULL
  AND t.code_name = 'Walk' AND r.code_name = 'Canvassed'
  AND (x.pctnum LIKE 'YU%' OR x.pctnum LIKE 'PM%')
