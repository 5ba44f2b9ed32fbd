-- Most recent non-blank note per CRM voter.
SELECT crm_id, note_id, created_at, note_text FROM (
  SELECT *, row_number() OVER (PARTITION BY crm_id ORDER BY created_at DESC, note_id DESC) AS rn
  FROM notes WHERE crm_id IS NOT NULL AND regexp_matches(note_text, '\S')
) WHERE rn = 1
