-- Crosswalk precincts without geometry or without a district.
WITH pcts AS (SELECT DISTINCT pctnum FROM precinct_xwalk WHERE pctnum IS NOT NULL),
geo AS (SELECT pctnum, count(district) AS districts FROM precinct_geo GROUP BY pctnum)
SELECT p.pctnum, CASE WHEN g.pctnum IS NULL THEN 'no_geometry' ELSE 'no_district' END AS reason
FROM pcts p LEFT JOIN geo g ON p.pctnum = g.pctnum
WHERE g.pctnum IS NULL OR g.districts = 0
