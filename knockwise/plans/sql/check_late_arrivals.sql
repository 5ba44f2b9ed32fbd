-- Distribution of sync lag in buckets.
WITH lagged AS (
  SELECT epoch_us(modified_at) - epoch_us(contacted_at) AS lag FROM contacts WHERE contacted_at IS NOT NULL
),
bucketed AS (
  SELECT CASE WHEN lag < 0 THEN 'negative'
              WHEN lag < 86400000000 THEN '0-1d'
              WHEN lag < 7 * 86400000000 THEN '1-7d'
              WHEN lag < 30 * 86400000000 THEN '7-30d'
              ELSE '30d+' END AS bucket
  FROM lagged
)
SELECT bucket, count(*) AS row_count, count(*)::DOUBLE / (SELECT count(*) FROM bucketed) AS share
FROM bucketed GROUP BY bucket
