-- Distinct voter-base name rows.
SELECT DISTINCT crm_id, first_name, last_name, city FROM voter_base
