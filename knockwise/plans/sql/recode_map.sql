-- Race relabelled for charts.
SELECT person_id, race AS raw_race,
       CASE WHEN race IS NULL OR race = 'unknown' THEN 'Unknown' WHEN race = 'asian' THEN 'AAPI'
            WHEN race = 'black' THEN 'Black' WHEN race = 'caucasian' THEN 'White'
            WHEN race = 'hispanic' THEN 'Latinx' WHEN race = 'nativeAmerican' THEN 'Native American'
            ELSE race END AS race
FROM person_attributes
