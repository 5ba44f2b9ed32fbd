-- Whether each canvass day is on or before the primary.
SELECT person_id, contact_date, contact_date <= DATE '2025-07-15' AS on_or_before FROM canvass_results
