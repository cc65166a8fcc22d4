WITH items0 AS (SELECT d.record_id, d.repo_id, d.data_type, d._insert_time, unnest(from_json(d.payload, '[{"id":"BIGINT","number":"BIGINT","state":"VARCHAR","user":{"login":"VARCHAR"},"created_at":"VARCHAR","closed_at":"VARCHAR"}]')) AS item FROM api_raw_details d WHERE d.repo_id IS NOT NULL AND d._insert_time IS NOT NULL AND d.data_type IN ('issues', 'pulls') AND json_valid(d.payload) AND json_type(d.payload) = 'ARRAY'),
items AS (SELECT record_id, repo_id, data_type, _insert_time, item.id AS item_id, item.number AS number, item.state AS state, item.user.login AS login, item.created_at AS created_at, item.closed_at AS closed_at FROM items0 WHERE item.id IS NOT NULL)
SELECT repo_id, stat_date, count(*) FILTER (WHERE data_type = 'issues' AND state = 'closed') AS closed_issues, count(DISTINCT login) AS contributor_count, avg(CASE WHEN data_type = 'issues' AND state = 'closed' AND COALESCE(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMPTZ, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ) IS NOT NULL AND COALESCE(try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMPTZ, try_strptime(closed_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ) IS NOT NULL THEN (epoch_us(COALESCE(try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(closed_at, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMPTZ, try_strptime(closed_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ)) - epoch_us(COALESCE(try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%f%z'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%fZ')::TIMESTAMPTZ, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ))) / 3600000000.0 END) AS avg_response_hours FROM (SELECT repo_id, strftime(_insert_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS stat_date, data_type, item_id, first(state ORDER BY _insert_time DESC, record_id DESC) AS state, first(login ORDER BY _insert_time DESC, record_id DESC) AS login, first(created_at ORDER BY _insert_time DESC, record_id DESC) AS created_at, first(closed_at ORDER BY _insert_time DESC, record_id DESC) AS closed_at FROM items GROUP BY 1, 2, 3, 4) GROUP BY repo_id, stat_date
