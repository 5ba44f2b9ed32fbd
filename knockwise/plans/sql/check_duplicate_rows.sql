-- Total, distinct and repeated rows per table.
WITH counts AS (
  SELECT 'canvass_results' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM canvass_results)) AS distinct_rows FROM canvass_results
  UNION ALL
  SELECT 'survey_responses' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses)) AS distinct_rows FROM survey_responses
  UNION ALL
  SELECT 'persons' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM persons)) AS distinct_rows FROM persons
  UNION ALL
  SELECT 'registrations' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM registrations)) AS distinct_rows FROM registrations
  UNION ALL
  SELECT 'phones' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM phones)) AS distinct_rows FROM phones
  UNION ALL
  SELECT 'person_attributes' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM person_attributes)) AS distinct_rows FROM person_attributes
  UNION ALL
  SELECT 'contacts' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM contacts)) AS distinct_rows FROM contacts
  UNION ALL
  SELECT 'notes' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM notes)) AS distinct_rows FROM notes
  UNION ALL
  SELECT 'voter_base' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM voter_base)) AS distinct_rows FROM voter_base
  UNION ALL
  SELECT 'crm_codes' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_codes)) AS distinct_rows FROM crm_codes
  UNION ALL
  SELECT 'precinct_xwalk' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM precinct_xwalk)) AS distinct_rows FROM precinct_xwalk
  UNION ALL
  SELECT 'precinct_geo' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM precinct_geo)) AS distinct_rows FROM precinct_geo
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows FROM counts
