-- Three most named top issues per county.
WITH mentions AS (
  SELECT g.county, s.response, count(*) AS mentions
  FROM survey_responses s
  JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
  JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
  JOIN (SELECT DISTINCT pctnum, county FROM precinct_geo) g ON x.pctnum = g.pctnum
  WHERE s.question = 'Top Issue' AND s.response IS NOT NULL
  GROUP BY g.county, s.response
),
ranked AS (
  SELECT county, CAST(row_number() OVER (PARTITION BY county ORDER BY mentions DESC, response) AS INTEGER) AS rank,
         response, mentions
  FROM mentions
)
SELECT county, rank, response, mentions FROM ranked WHERE rank <= 3
