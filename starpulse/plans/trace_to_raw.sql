WITH staged AS (
  SELECT repo_id, crawl_batch, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(crawl_batch) AS source_batch FROM staged GROUP BY repo_id, snapshot_date
)
SELECT s.repo_id, s.snapshot_date, s.source_batch, r.record_id, r._insert_time
FROM stg s LEFT JOIN trending_observations r ON s.repo_id = r.repo_id AND s.source_batch = r.crawl_batch
