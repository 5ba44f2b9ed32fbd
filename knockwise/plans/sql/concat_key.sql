-- Door key of each contact and voter-base row; NULL when a part is NULL.
SELECT c.contact_id, vb.household_id || CAST(CAST(c.contacted_at AS DATE) AS VARCHAR) AS door_key
FROM contacts c JOIN voter_base vb ON c.crm_id = vb.crm_id
