SELECT record_id, repo_id, event_time, _insert_time, crawl_date, ingest_date FROM (
  SELECT record_id, repo_id, event_time, _insert_time, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS crawl_date,
         CAST(_insert_time AT TIME ZONE 'UTC' AS DATE) AS ingest_date
  FROM trending_observations
) WHERE crawl_date IS NOT NULL AND crawl_date <> ingest_date
