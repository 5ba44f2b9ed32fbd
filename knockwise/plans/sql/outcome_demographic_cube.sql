-- Canvass rows by outcome for every subset of age band, gender and race.
WITH labelled AS (
  SELECT CASE WHEN s.result = 'Canvassed' THEN 'Canvassed' WHEN s.result IS NOT NULL THEN 'Not Canvassed' END AS canvass_result,
         CASE WHEN a.age < 18 THEN 'under 18'
              WHEN a.age BETWEEN 18 AND 24 THEN '18-24'
              WHEN a.age BETWEEN 25 AND 34 THEN '25-34'
              WHEN a.age BETWEEN 35 AND 44 THEN '35-44'
              WHEN a.age BETWEEN 45 AND 54 THEN '45-54'
              WHEN a.age BETWEEN 55 AND 64 THEN '55-64'
              WHEN a.age >= 65 THEN '65+' END AS age_bucket,
         CASE WHEN a.gender IN ('male', 'female') THEN a.gender ELSE 'unknown' END AS gender,
         CASE WHEN a.race IS NULL OR a.race = 'unknown' THEN 'Unknown'
              WHEN a.race = 'asian' THEN 'AAPI'
              WHEN a.race = 'black' THEN 'Black'
              WHEN a.race = 'caucasian' THEN 'White'
              WHEN a.race = 'hispanic' THEN 'Latinx'
              WHEN a.race = 'nativeAmerican' THEN 'Native American'
              ELSE a.race END AS race,
         s.person_id
  FROM canvass_results s LEFT JOIN person_attributes a ON s.person_id = a.person_id
)
SELECT canvass_result, age_bucket, gender, race,
       grouping(age_bucket) = 0 AS by_age, grouping(gender) = 0 AS by_gender, grouping(race) = 0 AS by_race,
       count(person_id) AS voters
FROM labelled
GROUP BY GROUPING SETS (
  (canvass_result), (canvass_result, age_bucket), (canvass_result, gender), (canvass_result, race),
  (canvass_result, age_bucket, gender), (canvass_result, age_bucket, race), (canvass_result, gender, race),
  (canvass_result, age_bucket, gender, race))
