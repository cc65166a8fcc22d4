WITH rows AS (
  SELECT repo_id, CAST(try_strptime(left(event_time, 10), '%Y-%m-%d') AS DATE) AS snapshot_date, stars, forks, _insert_time
  FROM trending_observations WHERE repo_id IS NOT NULL AND regexp_full_match(left(event_time, 10), '\d{4}-\d\d-\d\d')),
timed AS (
  SELECT *, (_insert_time AT TIME ZONE 'UTC') < snapshot_date + INTERVAL '1 day 30 minutes' AS early,
         max(stars) OVER d AS stars_final, max(forks) OVER d AS forks_final
  FROM rows WHERE snapshot_date IS NOT NULL WINDOW d AS (PARTITION BY repo_id, snapshot_date)),
days AS (
  SELECT repo_id, snapshot_date, NOT bool_or(early) AS missing,
         max(stars) FILTER (early) AS stars_published, any_value(stars_final) AS stars_final,
         max(forks) FILTER (early) AS forks_published, any_value(forks_final) AS forks_final,
         greatest(min(_insert_time), min(_insert_time) FILTER (stars = stars_final), min(_insert_time) FILTER (forks = forks_final)) AS settled_at
  FROM timed GROUP BY repo_id, snapshot_date)
SELECT * FROM days WHERE missing OR stars_published IS DISTINCT FROM stars_final OR forks_published IS DISTINCT FROM forks_final
