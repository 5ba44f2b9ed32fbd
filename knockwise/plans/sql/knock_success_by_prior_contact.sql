WITH latest AS (
  SELECT DISTINCT ON (contact_id) * FROM contacts ORDER BY contact_id, modified_at DESC
),
typed AS (
  SELECT contact_id, crm_id, contacted_at, min(t.code_name) AS channel, bool_or(t.code_name = 'Walk') AS knock,
    coalesce(any_value(result_id) IN (
      SELECT code_id FROM crm_codes WHERE code_type = 'result' AND code_name = 'Canvassed'
    ), false) AS success
  FROM latest JOIN crm_codes t ON contact_type_id = t.code_id AND t.code_type = 'contact_type'
  WHERE crm_id IS NOT NULL AND contacted_at IS NOT NULL
  GROUP BY contact_id, crm_id, contacted_at
),
placed AS (
  SELECT k.contact_id, k.success, (
    SELECT arg_max(p.channel, (p.contacted_at, p.contact_id)) FROM typed p
    WHERE NOT p.knock AND p.crm_id = k.crm_id AND p.contacted_at < k.contacted_at
      AND p.contacted_at >= k.contacted_at - INTERVAL 336 HOUR
  ) AS channel
  FROM typed k WHERE k.knock
)
SELECT channel, count(*) AS knocks, count(*) FILTER (WHERE success) AS successes,
  count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM placed GROUP BY channel
