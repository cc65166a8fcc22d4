WITH uniq AS (SELECT * FROM api_raw_details QUALIFY record_id IS NULL OR rank() OVER (PARTITION BY record_id ORDER BY _insert_time ASC NULLS LAST) = 1),
items0 AS (SELECT d.record_id, d.repo_id, d.data_type, d._insert_time, unnest(from_json(d.payload, '[{"id":"BIGINT","number":"BIGINT","state":"VARCHAR","user":{"login":"VARCHAR"},"created_at":"VARCHAR","closed_at":"VARCHAR"}]')) AS item FROM uniq d WHERE d.repo_id IS NOT NULL AND d._insert_time IS NOT NULL AND d.data_type IN ('issues', 'pulls') AND json_valid(d.payload) AND json_type(d.payload) = 'ARRAY'),
items AS (SELECT record_id, repo_id, data_type, _insert_time, item.id AS item_id, item.number AS number, item.state AS state, item.user.login AS login, item.created_at AS created_at, item.closed_at AS closed_at FROM items0 WHERE item.id IS NOT NULL)
SELECT repo_id, data_type, item_id, first(number ORDER BY _insert_time DESC, record_id DESC NULLS LAST) AS number, first(state ORDER BY _insert_time DESC, record_id DESC NULLS LAST) AS state, first(login ORDER BY _insert_time DESC, record_id DESC NULLS LAST) AS login, first(created_at ORDER BY _insert_time DESC, record_id DESC NULLS LAST) AS created_at, first(closed_at ORDER BY _insert_time DESC, record_id DESC NULLS LAST) AS closed_at, min(_insert_time) AS first_seen, max(_insert_time) AS last_seen
FROM items GROUP BY repo_id, data_type, item_id
