-- Contacts whose day is after 2025-01-01.
SELECT * FROM contacts WHERE CAST(contacted_at AS DATE) > DATE '2025-01-01'
