WITH raw AS (SELECT record_id, repo_id, repo_name, description, url, COALESCE(language, 'Unknown') AS language, stars, forks, daily_stars, stars_1d, stars_7d, topics, owner, COALESCE(license, '') AS license, is_fork, created_at, open_issues, crawl_batch, event_time, _insert_time FROM trending_observations),
dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, stars DESC NULLS LAST, repo_id ASC NULLS FIRST, repo_name ASC NULLS FIRST, description ASC NULLS FIRST, url ASC NULLS FIRST, language ASC NULLS FIRST, stars ASC NULLS FIRST, forks ASC NULLS FIRST, daily_stars ASC NULLS FIRST, stars_1d ASC NULLS FIRST, stars_7d ASC NULLS FIRST, topics ASC NULLS FIRST, owner ASC NULLS FIRST, license ASC NULLS FIRST, is_fork ASC NULLS FIRST, created_at ASC NULLS FIRST, open_issues ASC NULLS FIRST, crawl_batch ASC NULLS FIRST, event_time ASC NULLS FIRST) AS rn FROM raw WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL) WHERE rn = 1),
dim AS (SELECT repo_id, first(repo_name ORDER BY _insert_time DESC, record_id DESC) AS repo_name, first(description ORDER BY _insert_time DESC, record_id DESC) AS description, first(topics ORDER BY _insert_time DESC, record_id DESC) AS topics FROM dedup GROUP BY repo_id),
texts AS (SELECT repo_id, repo_name, list_transform(regexp_extract_all(concat_ws(' ', repo_name, description, array_to_string(topics, ' ')), '[\p{L}\p{N}]+'), lambda w: lower(w)) AS words FROM dim),
totals AS (SELECT count(*) AS n, avg(len(words)) AS a FROM texts),
postings AS (SELECT repo_id, len(words) AS l, word, count(*) AS f FROM (SELECT repo_id, words, unnest(words) AS word FROM texts) GROUP BY ALL),
holders AS (SELECT word, count(*) AS d FROM postings GROUP BY word),
asked AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(lower(phrase), '[\p{L}\p{N}]+')) AS word FROM (SELECT unnest(['local agent', 'rust compiler', 'Outil léger']) AS phrase)),
scored AS (SELECT phrase, repo_id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
  FROM asked JOIN postings USING (word) JOIN holders USING (word), totals GROUP BY phrase, repo_id)
SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, repo_id) AS rank_no, repo_id, repo_name, score
FROM scored JOIN texts USING (repo_id) QUALIFY rank_no <= 20
