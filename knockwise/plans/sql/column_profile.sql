-- Rows, NULLs and distinct values for every column of every table.
SELECT 'canvass_results' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM canvass_results
UNION ALL
SELECT 'canvass_results' AS table_name, 'contact_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "contact_date" IS NULL) AS null_rows, count(DISTINCT "contact_date") AS distinct_values FROM canvass_results
UNION ALL
SELECT 'canvass_results' AS table_name, 'result' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "result" IS NULL) AS null_rows, count(DISTINCT "result") AS distinct_values FROM canvass_results
UNION ALL
SELECT 'survey_responses' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'question' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "question" IS NULL) AS null_rows, count(DISTINCT "question") AS distinct_values FROM survey_responses
UNION ALL
SELECT 'survey_responses' AS table_name, 'response' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "response" IS NULL) AS null_rows, count(DISTINCT "response") AS distinct_values FROM survey_responses
UNION ALL
SELECT 'persons' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'first_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "first_name" IS NULL) AS null_rows, count(DISTINCT "first_name") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'last_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "last_name" IS NULL) AS null_rows, count(DISTINCT "last_name") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'address_line1' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "address_line1" IS NULL) AS null_rows, count(DISTINCT "address_line1") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'delivery_address' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "delivery_address" IS NULL) AS null_rows, count(DISTINCT "delivery_address") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "city" IS NULL) AS null_rows, count(DISTINCT "city") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(DISTINCT "state") AS distinct_values FROM persons
UNION ALL
SELECT 'persons' AS table_name, 'mail_zip' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "mail_zip" IS NULL) AS null_rows, count(DISTINCT "mail_zip") AS distinct_values FROM persons
UNION ALL
SELECT 'registrations' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "state" IS NULL) AS null_rows, count(DISTINCT "state") AS distinct_values FROM registrations
UNION ALL
SELECT 'registrations' AS table_name, 'precinct_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "precinct_code" IS NULL) AS null_rows, count(DISTINCT "precinct_code") AS distinct_values FROM registrations
UNION ALL
SELECT 'phones' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM phones
UNION ALL
SELECT 'phones' AS table_name, 'cell_phone' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "cell_phone" IS NULL) AS null_rows, count(DISTINCT "cell_phone") AS distinct_values FROM phones
UNION ALL
SELECT 'phones' AS table_name, 'land_phone' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "land_phone" IS NULL) AS null_rows, count(DISTINCT "land_phone") AS distinct_values FROM phones
UNION ALL
SELECT 'person_attributes' AS table_name, 'person_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "person_id" IS NULL) AS null_rows, count(DISTINCT "person_id") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'person_attributes' AS table_name, 'age' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "age" IS NULL) AS null_rows, count(DISTINCT "age") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'person_attributes' AS table_name, 'gender' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "gender" IS NULL) AS null_rows, count(DISTINCT "gender") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'person_attributes' AS table_name, 'race' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "race" IS NULL) AS null_rows, count(DISTINCT "race") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'person_attributes' AS table_name, 'income_bin' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "income_bin" IS NULL) AS null_rows, count(DISTINCT "income_bin") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'person_attributes' AS table_name, 'propensity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "propensity" IS NULL) AS null_rows, count(DISTINCT "propensity") AS distinct_values FROM person_attributes
UNION ALL
SELECT 'contacts' AS table_name, 'contact_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "contact_id" IS NULL) AS null_rows, count(DISTINCT "contact_id") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'crm_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "crm_id" IS NULL) AS null_rows, count(DISTINCT "crm_id") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'contacted_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "contacted_at" IS NULL) AS null_rows, count(DISTINCT "contacted_at") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'contact_type_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "contact_type_id" IS NULL) AS null_rows, count(DISTINCT "contact_type_id") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'result_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "result_id" IS NULL) AS null_rows, count(DISTINCT "result_id") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'canvassed_by' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "canvassed_by" IS NULL) AS null_rows, count(DISTINCT "canvassed_by") AS distinct_values FROM contacts
UNION ALL
SELECT 'contacts' AS table_name, 'modified_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "modified_at" IS NULL) AS null_rows, count(DISTINCT "modified_at") AS distinct_values FROM contacts
UNION ALL
SELECT 'notes' AS table_name, 'note_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "note_id" IS NULL) AS null_rows, count(DISTINCT "note_id") AS distinct_values FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'crm_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "crm_id" IS NULL) AS null_rows, count(DISTINCT "crm_id") AS distinct_values FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'note_text' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "note_text" IS NULL) AS null_rows, count(DISTINCT "note_text") AS distinct_values FROM notes
UNION ALL
SELECT 'notes' AS table_name, 'created_at' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "created_at" IS NULL) AS null_rows, count(DISTINCT "created_at") AS distinct_values FROM notes
UNION ALL
SELECT 'voter_base' AS table_name, 'crm_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "crm_id" IS NULL) AS null_rows, count(DISTINCT "crm_id") AS distinct_values FROM voter_base
UNION ALL
SELECT 'voter_base' AS table_name, 'first_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "first_name" IS NULL) AS null_rows, count(DISTINCT "first_name") AS distinct_values FROM voter_base
UNION ALL
SELECT 'voter_base' AS table_name, 'last_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "last_name" IS NULL) AS null_rows, count(DISTINCT "last_name") AS distinct_values FROM voter_base
UNION ALL
SELECT 'voter_base' AS table_name, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "city" IS NULL) AS null_rows, count(DISTINCT "city") AS distinct_values FROM voter_base
UNION ALL
SELECT 'voter_base' AS table_name, 'household_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "household_id" IS NULL) AS null_rows, count(DISTINCT "household_id") AS distinct_values FROM voter_base
UNION ALL
SELECT 'voter_base' AS table_name, 'precinct_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "precinct_code" IS NULL) AS null_rows, count(DISTINCT "precinct_code") AS distinct_values FROM voter_base
UNION ALL
SELECT 'crm_codes' AS table_name, 'code_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "code_type" IS NULL) AS null_rows, count(DISTINCT "code_type") AS distinct_values FROM crm_codes
UNION ALL
SELECT 'crm_codes' AS table_name, 'code_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "code_id" IS NULL) AS null_rows, count(DISTINCT "code_id") AS distinct_values FROM crm_codes
UNION ALL
SELECT 'crm_codes' AS table_name, 'code_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "code_name" IS NULL) AS null_rows, count(DISTINCT "code_name") AS distinct_values FROM crm_codes
UNION ALL
SELECT 'precinct_xwalk' AS table_name, 'precinct_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "precinct_code" IS NULL) AS null_rows, count(DISTINCT "precinct_code") AS distinct_values FROM precinct_xwalk
UNION ALL
SELECT 'precinct_xwalk' AS table_name, 'pctnum' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "pctnum" IS NULL) AS null_rows, count(DISTINCT "pctnum") AS distinct_values FROM precinct_xwalk
UNION ALL
SELECT 'precinct_xwalk' AS table_name, 'code_system' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "code_system" IS NULL) AS null_rows, count(DISTINCT "code_system") AS distinct_values FROM precinct_xwalk
UNION ALL
SELECT 'precinct_geo' AS table_name, 'pctnum' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "pctnum" IS NULL) AS null_rows, count(DISTINCT "pctnum") AS distinct_values FROM precinct_geo
UNION ALL
SELECT 'precinct_geo' AS table_name, 'county' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "county" IS NULL) AS null_rows, count(DISTINCT "county") AS distinct_values FROM precinct_geo
UNION ALL
SELECT 'precinct_geo' AS table_name, 'district' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "district" IS NULL) AS null_rows, count(DISTINCT "district") AS distinct_values FROM precinct_geo
UNION ALL
SELECT 'precinct_geo' AS table_name, 'geometry' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE "geometry" IS NULL) AS null_rows, count(DISTINCT "geometry") AS distinct_values FROM precinct_geo
