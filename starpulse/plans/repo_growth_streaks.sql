WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
chg AS (SELECT * FROM (SELECT repo_id, repo_name, language, lag(stars) OVER w AS stars_before, stars AS stars_after, stars - lag(stars) OVER w AS stars_delta, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS snapshot_date, _insert_time AS event_time FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo_id, _insert_time ORDER BY record_id DESC) AS k FROM dedup WHERE stars IS NOT NULL) WHERE k = 1) WINDOW w AS (PARTITION BY repo_id ORDER BY _insert_time)) WHERE stars_before IS NOT NULL AND stars_after <> stars_before),
days AS (SELECT repo_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, sum(stars_delta) AS net FROM chg GROUP BY 1, 2),
pos AS (SELECT repo_id, day, net, day - CAST(row_number() OVER (PARTITION BY repo_id ORDER BY day) AS INTEGER) AS run FROM days WHERE net > 0),
runs AS (SELECT repo_id, run, count(*) AS length, min(day) AS start, max(day) AS "end", CAST(sum(net) AS BIGINT) AS gained FROM pos GROUP BY repo_id, run)
SELECT repo_id, first(length ORDER BY length DESC, start ASC) AS longest_streak_days,
       first(start ORDER BY length DESC, start ASC) AS streak_start, first("end" ORDER BY length DESC, start ASC) AS streak_end,
       first(gained ORDER BY length DESC, start ASC) AS streak_stars_gained, CAST(sum(length) AS BIGINT) AS positive_days
FROM runs GROUP BY repo_id
