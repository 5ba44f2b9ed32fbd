-- Day of each contact time.
SELECT contact_id, contacted_at, CAST(contacted_at AS DATE) AS contact_date FROM contacts
