WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
r AS (SELECT record_id, repo_id, _insert_time, stars FROM dedup WHERE stars IS NOT NULL),
lookup AS (SELECT repo_id, _insert_time, stars FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id, _insert_time ORDER BY record_id DESC) AS k FROM r) WHERE k = 1),
probe AS (SELECT *, _insert_time - INTERVAL 24 HOUR AS t1, _insert_time - INTERVAL 7 DAY AS t7,
                 stars - first(stars) OVER (PARTITION BY repo_id, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d')
                                            ORDER BY _insert_time, record_id) AS daily_stars
          FROM r),
a1 AS (SELECT p.record_id, l.stars AS s1 FROM probe p ASOF LEFT JOIN lookup l ON p.repo_id = l.repo_id AND p.t1 >= l._insert_time),
a7 AS (SELECT p.record_id, l.stars AS s7 FROM probe p ASOF LEFT JOIN lookup l ON p.repo_id = l.repo_id AND p.t7 >= l._insert_time)
SELECT p.record_id, p.repo_id, p._insert_time, p.stars, p.daily_stars,
       COALESCE(p.stars - a1.s1, 0) AS stars_1d, COALESCE(p.stars - a7.s7, 0) AS stars_7d
FROM probe p JOIN a1 USING (record_id) JOIN a7 USING (record_id)
