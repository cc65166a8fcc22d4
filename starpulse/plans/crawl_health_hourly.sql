WITH answers AS (
  SELECT 'search' AS endpoint, fetched_at, http_status,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY' THEN json_array_length(body, '$.items') END END AS n
  FROM search_pages
  UNION ALL
  SELECT data_type, fetched_at, http_status,
         CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) END END
  FROM detail_responses)
SELECT endpoint, date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (http_status = 200 AND n IS NOT NULL) AS usable,
       count(*) FILTER (http_status = 403) AS rate_limited,
       count(*) FILTER (http_status NOT IN (200, 403)) AS failed,
       count(*) FILTER (http_status = 200 AND n IS NULL) AS unreadable,
       CAST(coalesce(sum(n) FILTER (http_status = 200), 0) AS BIGINT) AS items,
       count(*) FILTER (http_status = 200 AND n IS NOT NULL) / count(*) AS success_rate
FROM answers GROUP BY 1, 2
