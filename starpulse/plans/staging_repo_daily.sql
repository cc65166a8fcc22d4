WITH staged AS (
  SELECT repo_id, repo_name, COALESCE(language, 'Unknown') AS language, stars, forks, topics, description, url,
         owner, COALESCE(license, '') AS license, is_fork, crawl_batch AS source_batch,
         CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
)
SELECT repo_id, max(repo_name) AS repo_name, max(language) AS language, max(stars) AS stars, max(forks) AS forks,
       max(topics) AS topics, max(description) AS description, max(url) AS url, max(owner) AS owner,
       max(license) AS license, max(is_fork) AS is_fork, max(source_batch) AS source_batch, snapshot_date
FROM staged GROUP BY repo_id, snapshot_date
