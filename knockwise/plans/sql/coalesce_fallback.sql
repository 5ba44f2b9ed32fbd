-- Number to call per phones row.
SELECT person_id, coalesce(cell_phone, land_phone) AS phone_number FROM phones
