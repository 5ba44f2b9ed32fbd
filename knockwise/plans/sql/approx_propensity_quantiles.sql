-- Lower median and 90th percentile turnout score of canvass rows per precinct.
SELECT x.pctnum, count(*) AS row_count,
       quantile_disc(a.propensity, 0.5) AS p50, quantile_disc(a.propensity, 0.9) AS p90
FROM canvass_results s
JOIN registrations r ON s.person_id = r.person_id AND r.state = 'AZ'
JOIN precinct_xwalk x ON r.precinct_code = x.precinct_code AND x.code_system = 'voterfile'
JOIN person_attributes a ON s.person_id = a.person_id
WHERE x.pctnum IS NOT NULL AND a.propensity IS NOT NULL
GROUP BY x.pctnum
