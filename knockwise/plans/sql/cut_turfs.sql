WITH targets AS (
  SELECT person_id FROM person_attributes GROUP BY person_id HAVING max(propensity) >= 60
  EXCEPT SELECT person_id FROM canvass_results WHERE result = 'Canvassed'
),
homes AS (
  SELECT person_id, upper(trim(regexp_replace(city, '\s+', ' ', 'g'))) AS city,
    upper(trim(regexp_replace(address_line1, '\s+', ' ', 'g'))) AS address
  FROM persons WHERE state = 'AZ'
),
doors AS (
  SELECT x.pctnum, h.city, h.address, count(DISTINCT t.person_id) AS targets
  FROM targets t JOIN registrations r USING (person_id) JOIN precinct_xwalk x USING (precinct_code) JOIN homes h USING (person_id)
  WHERE r.state = 'AZ' AND x.code_system = 'voterfile' AND x.pctnum IS NOT NULL AND h.city <> '' AND h.address <> ''
  GROUP BY ALL
),
walked AS (
  SELECT *, row_number() OVER (
    PARTITION BY pctnum
    ORDER BY city, trim(regexp_replace(address, '^\d+', '')),
      coalesce(TRY_CAST(regexp_extract(address, '^\d+') AS HUGEINT), 0), address
  ) - 1 AS place
  FROM doors
)
SELECT pctnum, CAST(place // 25 + 1 AS INT) AS turf, CAST(place % 25 + 1 AS INT) AS stop, city, address, targets
FROM walked
