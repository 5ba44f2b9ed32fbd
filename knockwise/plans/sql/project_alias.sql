-- Person rows under call-list column names.
SELECT person_id, first_name, last_name, delivery_address AS address, city, state, mail_zip AS zip FROM persons
