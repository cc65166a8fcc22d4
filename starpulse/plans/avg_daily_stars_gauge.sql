WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
deltas AS (SELECT *, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d/%H') AS hour_slot, COALESCE(stars - lag(stars) OVER w, 0) AS d_stars, CASE WHEN forks IS NULL OR lag(forks) OVER w IS NULL THEN 0 ELSE forks - lag(forks) OVER w END AS d_forks FROM dedup WHERE stars IS NOT NULL WINDOW w AS (PARTITION BY repo_id ORDER BY _insert_time, record_id)),
slots AS (SELECT repo_id, first(repo_name ORDER BY _insert_time DESC, record_id DESC) AS repo_name, first(language ORDER BY _insert_time DESC, record_id DESC) AS language, hour_slot, first(stars ORDER BY _insert_time DESC, record_id DESC) AS current_stars, CAST(sum(d_stars) AS BIGINT) AS stars_increment, CAST(sum(d_forks) AS BIGINT) AS forks_increment, max(_insert_time) AS update_time FROM deltas GROUP BY repo_id, hour_slot),
gm AS (SELECT d.stat_date, d.total_trending_repos, d.total_stars_added, d.total_forks_added, d.total_stars_added / d.total_trending_repos AS avg_daily_stars, h.hottest_language, d.fastest_growing_repo, TIMESTAMPTZ '2026-03-04 00:00:00+00' AS etl_time FROM (SELECT stat_date, count(*) AS total_trending_repos, CAST(sum(s) AS BIGINT) AS total_stars_added, CAST(sum(f) AS BIGINT) AS total_forks_added, first(repo_name ORDER BY s DESC, repo_id ASC) AS fastest_growing_repo FROM (SELECT CAST(substr(hour_slot, 1, 10) AS DATE) AS stat_date, repo_id, sum(stars_increment) AS s, sum(forks_increment) AS f, first(repo_name ORDER BY hour_slot DESC) AS repo_name FROM slots GROUP BY 1, 2) GROUP BY stat_date) d LEFT JOIN (SELECT stat_date, first(language ORDER BY ls DESC, language ASC) AS hottest_language FROM (SELECT CAST(substr(hour_slot, 1, 10) AS DATE) AS stat_date, language, sum(stars_increment) AS ls FROM slots GROUP BY 1, 2) GROUP BY stat_date) h ON d.stat_date = h.stat_date)
SELECT avg(avg_daily_stars) AS avg_daily_stars FROM gm
