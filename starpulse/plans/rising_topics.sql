WITH obs AS (
  SELECT *, TIMESTAMPTZ '2026-03-03 12:00:00+00' - _insert_time AS age FROM trending_observations
  WHERE _insert_time <= TIMESTAMPTZ '2026-03-03 12:00:00+00' AND repo_id IS NOT NULL),
dedup AS (
  SELECT * FROM obs WHERE record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _insert_time, stars DESC NULLS LAST) = 1),
gains AS (
  SELECT repo_id, age, stars - lag(stars, 1, stars) OVER (PARTITION BY repo_id ORDER BY _insert_time, record_id) AS gain
  FROM dedup WHERE stars IS NOT NULL),
per_repo AS (
  SELECT repo_id, sum(gain) FILTER (age < INTERVAL 7 DAY) AS lately, sum(gain) FILTER (age >= INTERVAL 7 DAY AND age < INTERVAL 14 DAY) AS earlier
  FROM gains GROUP BY repo_id),
lists AS (
  SELECT repo_id, topics FROM obs WHERE topics IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY _insert_time DESC, record_id DESC NULLS LAST, topics DESC) = 1),
tagged AS (SELECT DISTINCT repo_id, unnest(topics) AS topic FROM lists),
totals AS (
  SELECT topic, count(*) AS repo_cnt, CAST(coalesce(sum(lately), 0) AS BIGINT) AS stars_gained,
         CAST(coalesce(sum(earlier), 0) AS BIGINT) AS stars_gained_before
  FROM tagged LEFT JOIN per_repo USING (repo_id) WHERE topic IS NOT NULL GROUP BY topic)
SELECT *, stars_gained - stars_gained_before AS change,
       row_number() OVER (ORDER BY stars_gained - stars_gained_before DESC, topic) AS rank_no
FROM totals
