-- Word frequencies across distinct notes.
WITH unique_notes AS (SELECT DISTINCT note_id, note_text FROM notes),
words AS (
  SELECT note_id, lower(unnest(regexp_extract_all(note_text, '\p{L}+'))) AS word FROM unique_notes
)
SELECT word, count(DISTINCT note_id) AS notes, count(*) AS occurrences FROM words GROUP BY word
