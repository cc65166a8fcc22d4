WITH lagged AS (
  SELECT crawl_batch,
         (epoch_us(_insert_time) - epoch_us(COALESCE(try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(event_time, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMPTZ, try_strptime(event_time, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ))) / 1000000.0 AS lag
  FROM trending_observations WHERE crawl_batch IS NOT NULL
), per AS (
  SELECT crawl_batch, count(*) AS row_count, CAST(max(lag) AS DOUBLE) AS max_lag_seconds FROM lagged GROUP BY crawl_batch
)
SELECT crawl_batch, row_count, max_lag_seconds,
       CASE WHEN max_lag_seconds IS NULL THEN NULL WHEN max_lag_seconds <= 30 THEN 'PASS'
            WHEN max_lag_seconds <= 300 THEN 'WARN' ELSE 'FAIL' END AS status
FROM per
