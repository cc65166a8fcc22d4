SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks,
       daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at,
       open_issues, crawl_batch, event_time, CAST(NULL AS VARCHAR) AS raw_json, _insert_time,
       strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS ingest_date
FROM trending_observations
