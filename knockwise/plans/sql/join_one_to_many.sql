-- Voter-base rows with every note on the voter.
SELECT vb.crm_id, vb.first_name, n.note_id, n.note_text
FROM voter_base vb LEFT JOIN notes n ON vb.crm_id = n.crm_id
