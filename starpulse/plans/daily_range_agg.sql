WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1)
SELECT repo_id, max(repo_name) AS repo_name, max(language) AS language, max(stars) AS total_stars, max(stars) - min(stars) AS daily_stars_delta, max(forks) AS total_forks, max(forks) - min(forks) AS daily_forks_delta, max(open_issues) AS open_issues_cnt, 0.0::DOUBLE AS avg_response_hours, 0::BIGINT AS contributor_cnt, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS stat_date, max(_insert_time) AS etl_time FROM dedup GROUP BY repo_id, stat_date
