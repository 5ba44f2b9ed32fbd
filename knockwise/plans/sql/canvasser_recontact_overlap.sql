WITH latest AS (
  SELECT DISTINCT ON (contact_id) * FROM contacts ORDER BY contact_id, modified_at DESC
),
knocks AS (
  SELECT DISTINCT canvassed_by AS canvasser, crm_id, CAST(contacted_at AS DATE) AS day
  FROM latest
  WHERE canvassed_by IS NOT NULL AND crm_id IS NOT NULL AND contacted_at IS NOT NULL
    AND contact_type_id IN (SELECT code_id FROM crm_codes WHERE code_type = 'contact_type' AND code_name = 'Walk')
)
SELECT a.canvasser AS canvasser_a, b.canvasser AS canvasser_b, count(DISTINCT crm_id) AS voters, count(*) AS overlaps
FROM knocks a JOIN knocks b USING (crm_id)
WHERE a.canvasser < b.canvasser AND abs(a.day - b.day) <= 7
GROUP BY ALL
