-- Contact type and result names of every contact row.
SELECT c.contact_id, c.modified_at, t.code_name AS contact_type, r.code_name AS result
FROM contacts c
LEFT JOIN (SELECT * FROM crm_codes WHERE code_type = 'contact_type') t ON c.contact_type_id = t.code_id
LEFT JOIN (SELECT * FROM crm_codes WHERE code_type = 'result') r ON c.result_id = r.code_id
