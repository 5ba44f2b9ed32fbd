-- Contacts that name their canvasser.
SELECT * FROM contacts WHERE canvassed_by IS NOT NULL
