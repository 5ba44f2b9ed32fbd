-- Notes whose words include water, rent or agua.
WITH unique_notes AS (SELECT DISTINCT note_id, crm_id, note_text, created_at FROM notes),
words AS (
  SELECT note_id, crm_id, created_at, lower(unnest(regexp_extract_all(note_text, '\p{L}+'))) AS word FROM unique_notes
)
SELECT DISTINCT note_id, word AS term, crm_id, created_at FROM words WHERE word IN ('water', 'rent', 'agua')
