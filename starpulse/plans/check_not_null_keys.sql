WITH staged AS (
  SELECT repo_id, crawl_batch, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(crawl_batch) AS source_batch FROM staged GROUP BY repo_id, snapshot_date
)
SELECT 'repo_id' AS column_name, repo_id, snapshot_date, source_batch FROM stg WHERE repo_id IS NULL
UNION ALL
SELECT 'snapshot_date' AS column_name, repo_id, snapshot_date, source_batch FROM stg WHERE snapshot_date IS NULL
