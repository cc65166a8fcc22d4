WITH obs AS (
  SELECT repo_id, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS snapshot_date, stars, record_id, _insert_time,
         coalesce(split_part(crawl_batch, '_', 1) = (SELECT max(split_part(crawl_batch, '_', 1)) FROM trending_observations), false) AS gone
  FROM trending_observations WHERE repo_id IS NOT NULL AND _insert_time IS NOT NULL),
best AS (
  SELECT repo_id, snapshot_date, bool_or(gone) AS touched, bool_and(gone) AS removed,
         array_agg(stars ORDER BY _insert_time DESC, record_id DESC NULLS LAST, stars DESC NULLS LAST) AS ranked,
         array_agg(stars ORDER BY _insert_time DESC, record_id DESC NULLS LAST, stars DESC NULLS LAST) FILTER (NOT gone) AS kept
  FROM obs GROUP BY repo_id, snapshot_date)
SELECT repo_id, snapshot_date, ranked[1] AS stars_before, kept[1] AS stars_after, removed FROM best WHERE touched
