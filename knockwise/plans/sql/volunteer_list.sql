-- Call list of in-state volunteers with a phone, names proper-cased.
SELECT DISTINCT r.person_id,
       coalesce(ph.cell_phone, ph.land_phone) AS phone_number,
       array_to_string(list_transform(regexp_extract_all(p.first_name, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS first_name,
       array_to_string(list_transform(regexp_extract_all(p.last_name, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS last_name,
       array_to_string(list_transform(regexp_extract_all(p.delivery_address, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS address,
       array_to_string(list_transform(regexp_extract_all(p.city, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS city,
       p.state, p.mail_zip AS zip
FROM survey_responses r
JOIN persons p ON r.person_id = p.person_id
JOIN phones ph ON r.person_id = ph.person_id
WHERE r.question = '2025 Volunteer Ask' AND r.response = 'Yes' AND p.state = 'AZ'
  AND coalesce(ph.cell_phone, ph.land_phone) IS NOT NULL
