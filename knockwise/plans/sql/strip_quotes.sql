-- Income band without double quotes.
SELECT person_id, income_bin AS raw_income_bin, replace(income_bin, '"', '') AS income_bin FROM person_attributes
