-- Campaign phase of each canvass day.
SELECT DISTINCT contact_date,
       CASE WHEN contact_date <= DATE '2025-07-15' THEN 'pre-primary'
            WHEN contact_date > DATE '2025-07-15' THEN 'post-primary' END AS campaign_phase
FROM canvass_results
