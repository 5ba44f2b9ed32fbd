-- Sort position of each outcome label.
SELECT DISTINCT CASE WHEN result = 'Canvassed' THEN 'Canvassed' ELSE 'Not Canvassed' END AS canvass_result,
       CASE CASE WHEN result = 'Canvassed' THEN 'Canvassed' ELSE 'Not Canvassed' END WHEN 'Canvassed' THEN 1 ELSE 2 END AS position
FROM canvass_results
