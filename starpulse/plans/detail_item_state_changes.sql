WITH usable AS (
  SELECT repo_id, data_type, try_cast(event_time AS TIMESTAMPTZ) AS seen_at, payload FROM api_raw_details
  WHERE repo_id IS NOT NULL AND data_type IN ('issues', 'pulls')
    AND regexp_full_match(event_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)') AND try_cast(event_time AS TIMESTAMPTZ) IS NOT NULL
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
items AS (SELECT repo_id, data_type, seen_at, unnest(from_json(payload, '["JSON"]')) AS item FROM usable),
seen AS (
  SELECT repo_id, data_type, CAST(item ->> '$.id' AS BIGINT) AS item_id, seen_at, max(item ->> '$.state') AS state FROM items
  WHERE json_type(item, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(item, '$.state') = 'VARCHAR' GROUP BY 1, 2, 3, 4),
steps AS (
  SELECT repo_id, data_type, item_id, lag(state) OVER w AS state_before, state AS state_after, lag(seen_at) OVER w AS seen_before, seen_at AS seen_after
  FROM seen WINDOW w AS (PARTITION BY repo_id, data_type, item_id ORDER BY seen_at))
SELECT * FROM steps WHERE state_before <> state_after
