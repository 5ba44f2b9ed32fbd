-- Proper-cased names and city of each person row.
SELECT person_id,
       array_to_string(list_transform(regexp_extract_all(first_name, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS first_name,
       array_to_string(list_transform(regexp_extract_all(last_name, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS last_name,
       array_to_string(list_transform(regexp_extract_all(city, '[^\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]+|[\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]'), lambda x: upper(left(x, 1)) || lower(substr(x, 2))), '') AS city
FROM persons
