WITH staged AS (
  SELECT repo_id, stars, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(stars) AS stars FROM staged GROUP BY repo_id, snapshot_date
)
SELECT repo_id, snapshot_date, stars FROM stg WHERE stars < 0
