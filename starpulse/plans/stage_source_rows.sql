SELECT record_id, repo_id, stars, event_time, _insert_time, crawl_batch AS source_batch,
       CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
FROM trending_observations
WHERE event_time IS NOT NULL
