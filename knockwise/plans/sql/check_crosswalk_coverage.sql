-- Vendor precinct codes the crosswalk cannot map, with the activity rows they affect.
WITH vf AS (
  SELECT r.person_id, r.precinct_code FROM registrations r
  WHERE r.state = 'AZ' AND NOT EXISTS (
    SELECT 1 FROM precinct_xwalk x WHERE x.code_system = 'voterfile' AND x.precinct_code = r.precinct_code AND x.pctnum IS NOT NULL)
),
crm AS (
  SELECT v.crm_id, v.precinct_code FROM voter_base v
  WHERE NOT EXISTS (
    SELECT 1 FROM precinct_xwalk x WHERE x.code_system = 'crm' AND x.precinct_code = v.precinct_code AND x.pctnum IS NOT NULL)
)
SELECT 'voterfile' AS code_system, precinct_code, count(*) AS records,
       CAST(coalesce(sum((SELECT count(*) FROM canvass_results c WHERE c.person_id = vf.person_id)), 0) AS BIGINT) AS affected_rows
FROM vf GROUP BY precinct_code
UNION ALL
SELECT 'crm', precinct_code, count(*),
       CAST(coalesce(sum((SELECT count(*) FROM contacts c WHERE c.crm_id = crm.crm_id)), 0) AS BIGINT)
FROM crm GROUP BY precinct_code
