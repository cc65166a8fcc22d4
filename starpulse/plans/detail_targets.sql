WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
rows AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_batch, repo_id ORDER BY _insert_time DESC, record_id DESC) AS one
  FROM dedup
  WHERE CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) > DATE '2026-01-01' AND stars IS NOT NULL AND crawl_batch IS NOT NULL
), ranked AS (
  SELECT crawl_batch, repo_id, row_number() OVER (PARTITION BY crawl_batch ORDER BY stars DESC, repo_id ASC) AS rank_no
  FROM rows WHERE one = 1
)
SELECT crawl_batch, repo_id, rank_no, t.data_type
FROM ranked CROSS JOIN (VALUES ('issues'), ('pulls')) AS t(data_type)
WHERE rank_no <= 10
