WITH staged AS (
  SELECT repo_id, stars, CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(stars) AS stars FROM staged GROUP BY repo_id, snapshot_date
), counts AS (
  SELECT 'not_null_repo_id' AS check_name, (SELECT count(*) FROM stg WHERE repo_id IS NULL) AS n
  UNION ALL SELECT 'not_null_snapshot_date', (SELECT count(*) FROM stg WHERE snapshot_date IS NULL)
  UNION ALL SELECT 'unique_repo_id', (SELECT count(*) FROM (SELECT repo_id FROM stg WHERE repo_id IS NOT NULL
                                      GROUP BY repo_id HAVING count(*) > 1))
  UNION ALL SELECT 'unique_repo_id_snapshot_date', (SELECT count(*) FROM (SELECT repo_id, snapshot_date FROM stg
                                      WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
                                      GROUP BY repo_id, snapshot_date HAVING count(*) > 1))
  UNION ALL SELECT 'range_stars_min_0', (SELECT count(*) FROM stg WHERE stars < 0)
)
SELECT check_name, CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       '{"violations":' || CAST(n AS VARCHAR) || '}' AS detail,
       TIMESTAMPTZ '2026-03-04 00:00:00+00' AS checked_at
FROM counts
