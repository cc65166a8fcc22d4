WITH seen AS (
  SELECT repo_id, try_cast(event_time AS TIMESTAMPTZ) AS seen_at, max(stars) AS stars FROM trending_observations
  WHERE repo_id IS NOT NULL
    AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') AND try_cast(event_time AS TIMESTAMPTZ) IS NOT NULL
  GROUP BY 1, 2),
marked AS (SELECT *, coalesce(seen_at - lag(seen_at) OVER (PARTITION BY repo_id ORDER BY seen_at) > INTERVAL 24 HOUR, true) AS starts FROM seen),
numbered AS (SELECT *, CAST(sum(CAST(starts AS INT)) OVER (PARTITION BY repo_id ORDER BY seen_at) AS BIGINT) AS stay_no FROM marked),
stays AS (
  SELECT repo_id, stay_no, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
         arg_max(stars, seen_at) - arg_min(stars, seen_at) AS stars_gained
  FROM numbered GROUP BY repo_id, stay_no)
SELECT repo_id, stay_no, first_seen, last_seen, sightings, stars_gained,
       CAST(floor((epoch_us(first_seen) - epoch_us(lag(last_seen) OVER (PARTITION BY repo_id ORDER BY stay_no))) / 1000000) AS BIGINT) AS away_seconds,
       last_seen + INTERVAL 24 HOUR >= (SELECT max(seen_at) FROM seen) AS ongoing
FROM stays
