WITH staged AS (
  SELECT repo_id, repo_name, COALESCE(language, 'Unknown') AS language, stars, forks, topics, description, url,
         owner, COALESCE(license, '') AS license, is_fork, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, max(repo_name) AS repo_name, max(topics) AS topics, max(description) AS description,
         max(url) AS url, max(owner) AS owner, max(license) AS license, max(is_fork) AS is_fork, snapshot_date
  FROM staged GROUP BY repo_id, snapshot_date
)
SELECT repo_id, repo_name, owner, owner || '/' || repo_name AS full_name, description, url, topics, license, is_fork,
       min(snapshot_date) AS first_trending_date, TIMESTAMPTZ '2026-03-04 00:00:00+00' AS etl_time
FROM stg GROUP BY repo_id, repo_name, owner, description, url, topics, license, is_fork
