WITH staged AS (
  SELECT repo_id, COALESCE(language, 'Unknown') AS language, stars,
         CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, snapshot_date, max(language) AS language, max(stars) AS stars FROM staged GROUP BY repo_id, snapshot_date
)
SELECT repo_id, snapshot_date, language, stars,
       row_number() OVER (PARTITION BY language ORDER BY stars DESC NULLS LAST, repo_id ASC, snapshot_date ASC) AS rank_by_language
FROM stg WHERE repo_id IS NOT NULL AND snapshot_date IS NOT NULL
