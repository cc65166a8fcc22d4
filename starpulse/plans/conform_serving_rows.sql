WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
h AS (SELECT * EXCLUDE (rn) FROM (SELECT repo_id, repo_name, language, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d/%H') AS hour_slot, stars AS current_stars, stars_1d AS stars_increment, forks AS forks_increment, 0::BIGINT AS rank_by_stars, 0::BIGINT AS rank_by_language, _insert_time AS update_time, row_number() OVER (PARTITION BY repo_id, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d/%H') ORDER BY _insert_time DESC, record_id DESC NULLS LAST, repo_name ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, forks ASC NULLS FIRST) AS rn FROM raw WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1)
SELECT * FROM h WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND hour_slot IS NOT NULL AND octet_length(encode(repo_name)) <= 256 AND octet_length(encode(hour_slot)) <= 16 AND (language IS NULL OR octet_length(encode(language)) <= 64)
