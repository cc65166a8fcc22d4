WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
seen AS (SELECT DISTINCT repo_id, CAST(_insert_time AT TIME ZONE 'UTC' AS DATE) AS day FROM dedup),
days AS (SELECT DISTINCT day FROM seen),
prev AS (SELECT repo_id, CAST(day + INTERVAL 1 DAY AS DATE) AS day FROM seen),
j AS (SELECT COALESCE(s.day, p.day) AS day, s.repo_id AS is_id, p.repo_id AS was_id
      FROM seen s FULL OUTER JOIN prev p ON s.repo_id = p.repo_id AND s.day = p.day)
SELECT day AS stat_date,
       count(*) FILTER (WHERE is_id IS NOT NULL AND was_id IS NULL) AS entered,
       count(*) FILTER (WHERE is_id IS NULL AND was_id IS NOT NULL) AS "left",
       count(*) FILTER (WHERE is_id IS NOT NULL AND was_id IS NOT NULL) AS stayed
FROM j WHERE day IN (SELECT day FROM days) GROUP BY day
