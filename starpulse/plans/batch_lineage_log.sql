WITH staged AS (
  SELECT repo_id, crawl_batch, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(crawl_batch) AS source_batch FROM staged GROUP BY repo_id, snapshot_date
)
SELECT DISTINCT 'ods_trending_raw' AS source_table, 'stg_repo_daily' AS target_table, 'ETL' AS relation,
       source_batch AS batch_id, TIMESTAMPTZ '2026-03-04 00:00:00+00' AS etl_time
FROM stg WHERE source_batch IS NOT NULL
