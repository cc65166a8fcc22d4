WITH staged AS (
  SELECT repo_id, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date FROM staged GROUP BY repo_id, snapshot_date
)
SELECT 'repo_id' AS check_name, repo_id, CAST(NULL AS DATE) AS snapshot_date, count(*) AS occurrences
FROM stg WHERE repo_id IS NOT NULL GROUP BY repo_id HAVING count(*) > 1
UNION ALL
SELECT 'repo_id,snapshot_date' AS check_name, repo_id, snapshot_date, count(*) AS occurrences
FROM stg WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY repo_id, snapshot_date HAVING count(*) > 1
