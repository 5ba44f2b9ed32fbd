WITH crm AS (
  SELECT DISTINCT v.crm_id, x.pctnum,
    upper(trim(regexp_replace(v.first_name, '\s+', ' ', 'g'))) AS first,
    upper(trim(regexp_replace(v.last_name, '\s+', ' ', 'g'))) AS last
  FROM voter_base v JOIN precinct_xwalk x USING (precinct_code)
  WHERE x.code_system = 'crm' AND x.pctnum IS NOT NULL
),
file AS (
  SELECT DISTINCT p.person_id, x.pctnum,
    upper(trim(regexp_replace(p.first_name, '\s+', ' ', 'g'))) AS first,
    upper(trim(regexp_replace(p.last_name, '\s+', ' ', 'g'))) AS last
  FROM persons p JOIN registrations r USING (person_id) JOIN precinct_xwalk x USING (precinct_code)
  WHERE x.code_system = 'voterfile' AND x.pctnum IS NOT NULL
),
pairs AS (
  SELECT DISTINCT crm_id, person_id
  FROM crm JOIN file USING (first, last, pctnum)
  WHERE first <> '' AND last <> ''
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY crm_id) AS people, count(*) OVER (PARTITION BY person_id) AS voters FROM pairs
)
SELECT v.crm_id, max(CASE WHEN people = 1 AND voters = 1 THEN person_id END) AS person_id, count(person_id) AS candidates
FROM (SELECT DISTINCT crm_id FROM voter_base) v LEFT JOIN counted USING (crm_id)
GROUP BY v.crm_id
