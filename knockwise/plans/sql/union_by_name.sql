-- Vendor precinct codes in use, voter file and CRM stacked by column name.
SELECT person_id, state, precinct_code, NULL::BIGINT AS crm_id FROM registrations
UNION ALL
SELECT NULL, NULL, precinct_code, crm_id FROM voter_base
