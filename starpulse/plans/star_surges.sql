WITH dedup AS (
  SELECT repo_id, repo_name, stars, record_id, _insert_time FROM trending_observations
  WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _insert_time, stars DESC NULLS LAST) = 1),
gains AS (
  SELECT repo_id, repo_name, CAST(_insert_time AT TIME ZONE 'UTC' AS DATE) AS stat_date,
         stars - lag(stars, 1, stars) OVER (PARTITION BY repo_id ORDER BY _insert_time, record_id) AS gain
  FROM dedup WHERE stars IS NOT NULL),
days AS (
  SELECT repo_id, stat_date, max(repo_name) AS repo_name, CAST(sum(gain) AS BIGINT) AS stars_gained
  FROM gains GROUP BY repo_id, stat_date),
usual AS (
  SELECT d.repo_id, d.stat_date, any_value(d.repo_name) AS repo_name, any_value(d.stars_gained) AS stars_gained, median(b.stars_gained) AS usual_gain
  FROM days d JOIN days b ON b.repo_id = d.repo_id AND b.stat_date BETWEEN d.stat_date - 7 AND d.stat_date - 1
  GROUP BY d.repo_id, d.stat_date)
SELECT repo_id, stat_date, repo_name, stars_gained, usual_gain, stars_gained / usual_gain AS surge
FROM usual WHERE usual_gain > 0 AND stars_gained >= 3 * usual_gain
