WITH names AS (
  SELECT repo_id, try_cast(event_time AS TIMESTAMPTZ) AS seen_at, max(repo_name) AS name FROM trending_observations
  WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
    AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') AND try_cast(event_time AS TIMESTAMPTZ) IS NOT NULL
  GROUP BY 1, 2),
steps AS (
  SELECT repo_id, lag(name) OVER w AS name_before, name AS name_after, lag(seen_at) OVER w AS last_seen_before, seen_at AS first_seen_after,
         last_value(name) OVER (PARTITION BY repo_id ORDER BY seen_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS current_name
  FROM names WINDOW w AS (PARTITION BY repo_id ORDER BY seen_at))
SELECT repo_id, name_before, name_after, split_part(name_before, '/', 1) <> split_part(name_after, '/', 1) AS owner_changed,
       last_seen_before, first_seen_after, current_name
FROM steps WHERE name_before <> name_after
