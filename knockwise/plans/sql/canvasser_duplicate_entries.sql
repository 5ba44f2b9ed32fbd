WITH latest AS (
  SELECT DISTINCT ON (contact_id) * FROM contacts ORDER BY contact_id, modified_at DESC
),
timed AS (
  SELECT contact_id, canvassed_by, crm_id, contacted_at,
    lag(contact_id) OVER pair AS previous_contact_id, lag(contacted_at) OVER pair AS previous_at
  FROM latest
  WHERE canvassed_by IS NOT NULL AND crm_id IS NOT NULL AND contacted_at IS NOT NULL
  WINDOW pair AS (PARTITION BY canvassed_by, crm_id ORDER BY contacted_at, contact_id)
)
SELECT contact_id, previous_contact_id, canvassed_by, crm_id, contacted_at,
  (epoch_us(contacted_at) - epoch_us(previous_at)) / 1e6 AS gap_seconds
FROM timed
WHERE contacted_at - previous_at <= INTERVAL 10 MINUTE
