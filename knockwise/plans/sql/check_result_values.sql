-- Each canvass result label, its rows and whether the result dictionary knows it.
WITH names AS (SELECT DISTINCT code_name FROM crm_codes WHERE code_type = 'result'),
counts AS (SELECT result, count(*) AS row_count FROM canvass_results GROUP BY result)
SELECT c.result, c.row_count,
       coalesce(EXISTS (SELECT 1 FROM names n WHERE n.code_name = c.result), false) AS known,
       c.result IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM names n WHERE n.code_name = c.result)
         AND EXISTS (SELECT 1 FROM names n WHERE lower(regexp_replace(n.code_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(c.result, '^\s+|\s+$', '', 'g'))) AS near_known
FROM counts c
