-- Walk metrics of precincts with a conversation; walks without a household are no doors.
WITH scoped AS (
  SELECT c.crm_id, c.result_id, CAST(c.contacted_at AS DATE) AS day, vb.household_id, x.pctnum
  FROM contacts c
  JOIN voter_base vb ON c.crm_id = vb.crm_id
  JOIN (SELECT * FROM crm_codes WHERE code_type = 'contact_type') t ON c.contact_type_id = t.code_id
  JOIN precinct_xwalk x ON vb.precinct_code = x.precinct_code AND x.code_system = 'crm'
  WHERE CAST(c.contacted_at AS DATE) > DATE '2025-01-01' AND c.canvassed_by IS NOT NULL
    AND t.code_name = 'Walk'
    AND (x.pctnum LIKE 'YU%' OR x.pctnum LIKE 'PM%' OR x.pctnum LIKE 'CH%')
),
attempts AS (SELECT pctnum, count(*) AS attempts FROM scoped GROUP BY pctnum),
doors AS (SELECT pctnum, count(DISTINCT household_id || '|' || CAST(day AS VARCHAR)) AS doors FROM scoped
          GROUP BY pctnum),
successes AS (
  SELECT s.pctnum, count(*) AS contacts
  FROM scoped s JOIN (SELECT * FROM crm_codes WHERE code_type = 'result') r ON s.result_id = r.code_id
  WHERE r.code_name = 'Canvassed' GROUP BY s.pctnum
)
SELECT a.pctnum, a.attempts, d.doors, c.contacts
FROM attempts a JOIN doors d ON a.pctnum = d.pctnum JOIN successes c ON a.pctnum = c.pctnum
