-- Gender kept when exactly male or female, else unknown.
SELECT person_id, gender AS raw_gender, CASE WHEN gender IN ('male', 'female') THEN gender ELSE 'unknown' END AS gender
FROM person_attributes
