WITH staged AS (
  SELECT record_id, repo_id, stars, forks, _insert_time, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, snapshot_date
                               ORDER BY stars DESC NULLS LAST, _insert_time ASC, record_id ASC NULLS FIRST, forks ASC NULLS FIRST) AS rn
  FROM staged WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT repo_id, snapshot_date, record_id, stars, forks, _insert_time FROM ranked WHERE rn = 1
