-- Presence and NULL count of the required canvass columns.
SELECT * FROM (VALUES
  ('person_id', true, (SELECT count(*) FILTER (WHERE person_id IS NULL) FROM canvass_results), (SELECT count(*) FROM canvass_results)),
  ('contact_date', true, (SELECT count(*) FILTER (WHERE contact_date IS NULL) FROM canvass_results), (SELECT count(*) FROM canvass_results)),
  ('result', true, (SELECT count(*) FILTER (WHERE result IS NULL) FROM canvass_results), (SELECT count(*) FROM canvass_results))
) AS t(column_name, present, null_rows, total_rows)
