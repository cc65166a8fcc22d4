WITH staged AS (
  SELECT repo_id, repo_name, COALESCE(language, 'Unknown') AS language, stars, forks,
         CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) AS snapshot_date
  FROM trending_observations WHERE event_time IS NOT NULL
), stg AS (
  SELECT repo_id, max(repo_name) AS repo_name, max(language) AS language, max(stars) AS stars, max(forks) AS forks,
         snapshot_date
  FROM staged GROUP BY repo_id, snapshot_date
), daily AS (
  SELECT repo_id, repo_name, language, strftime(snapshot_date, '%Y-%m-%d') || '/00' AS hour_slot,
         max(stars) AS current_stars, max(stars) - min(stars) AS stars_increment, max(forks) - min(forks) AS forks_increment
  FROM stg GROUP BY repo_id, repo_name, language, snapshot_date
)
SELECT repo_id, repo_name, language, hour_slot, current_stars, stars_increment, forks_increment,
       row_number() OVER (ORDER BY current_stars DESC NULLS LAST, repo_id ASC NULLS FIRST, hour_slot ASC NULLS FIRST,
                          repo_name ASC NULLS FIRST) AS rank_by_stars,
       row_number() OVER (PARTITION BY language ORDER BY current_stars DESC NULLS LAST, repo_id ASC NULLS FIRST,
                          hour_slot ASC NULLS FIRST, repo_name ASC NULLS FIRST) AS rank_by_language,
       TIMESTAMPTZ '2026-03-04 00:00:00+00' AS etl_time
FROM daily
