-- CRM crosswalk rows of precincts starting YU, PM or CH.
SELECT * FROM precinct_xwalk
WHERE code_system = 'crm' AND (pctnum LIKE 'YU%' OR pctnum LIKE 'PM%' OR pctnum LIKE 'CH%')
