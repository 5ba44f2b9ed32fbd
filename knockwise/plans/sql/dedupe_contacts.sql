-- Each distinct contacts row once.
SELECT DISTINCT contact_id, crm_id, contacted_at, contact_type_id, result_id, canvassed_by, modified_at FROM contacts
