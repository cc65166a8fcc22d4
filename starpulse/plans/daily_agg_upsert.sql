WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
snap AS (SELECT * EXCLUDE (rn) FROM (SELECT repo_id, repo_name, description, url, language AS primary_language, stars, forks, daily_stars, stars_1d, stars_7d, topics, open_issues, 0::BIGINT AS closed_issues, 0::BIGINT AS contributor_count, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS snapshot_date, _insert_time AS etl_time, row_number() OVER (PARTITION BY repo_id, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') ORDER BY _insert_time DESC, record_id DESC NULLS LAST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, open_issues ASC NULLS FIRST) AS rn FROM raw WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1)
SELECT repo_id, max(repo_name) AS repo_name, max(primary_language) AS language, max(stars) AS total_stars, max(stars) - min(stars) AS daily_stars_delta, max(forks) AS total_forks, max(forks) - min(forks) AS daily_forks_delta, max(open_issues) AS open_issues_cnt, 0.0::DOUBLE AS avg_response_hours, max(contributor_count) AS contributor_cnt, snapshot_date AS stat_date, max(etl_time) AS etl_time
FROM snap GROUP BY repo_id, snapshot_date
