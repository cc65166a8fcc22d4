WITH obs AS (
  SELECT repo_id, crawl_batch, record_id, stars, _insert_time, date_trunc('hour', _insert_time) AS hour, date_trunc('day', _insert_time) AS day
  FROM trending_observations WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL),
dedup AS (
  SELECT * FROM obs WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _insert_time, stars DESC NULLS LAST, crawl_batch DESC NULLS LAST) = 1),
picks AS (
  SELECT 'dwd_repo_snapshot_di' AS target_table, * FROM obs
  QUALIFY row_number() OVER (PARTITION BY repo_id, day ORDER BY _insert_time DESC, record_id DESC NULLS LAST, crawl_batch DESC NULLS LAST) = 1
  UNION ALL
  SELECT 'dws_repo_hourly_agg', * FROM obs
  QUALIFY row_number() OVER (PARTITION BY repo_id, hour ORDER BY _insert_time DESC, record_id DESC NULLS LAST, crawl_batch DESC NULLS LAST) = 1
  UNION ALL
  SELECT 'dim_repo', * FROM dedup QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC) = 1)
SELECT 'ods_trending_raw' AS source_table, target_table, 'ETL' AS relation, crawl_batch AS batch_id, count(*) AS row_cnt
FROM picks GROUP BY target_table, crawl_batch
