-- Contact type and result ids that are NULL or missing from the dictionary.
SELECT 'contact_type' AS code_type, contact_type_id AS code_id, count(*) AS row_count
FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM crm_codes d WHERE d.code_type = 'contact_type' AND d.code_id = c.contact_type_id)
GROUP BY contact_type_id
UNION ALL
SELECT 'result', result_id, count(*)
FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM crm_codes d WHERE d.code_type = 'result' AND d.code_id = c.result_id)
GROUP BY result_id
