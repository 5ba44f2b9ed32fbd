-- Latest synced version of each contact id.
SELECT contact_id, crm_id, contacted_at, contact_type_id, result_id, canvassed_by, modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY modified_at DESC) AS rn FROM contacts)
WHERE rn = 1
