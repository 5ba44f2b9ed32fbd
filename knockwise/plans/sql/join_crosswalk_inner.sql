-- Contacts placed in precincts through the voter base; unmapped contacts drop.
SELECT c.crm_id, c.contact_id, x.pctnum
FROM contacts c
JOIN voter_base vb ON c.crm_id = vb.crm_id
JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
WHERE x.pctnum IS NOT NULL
