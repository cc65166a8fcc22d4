WITH used AS (SELECT row_number() OVER () AS id, topic, msg_time, value FROM crawler_messages WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
fields AS (
  SELECT DISTINCT used.id AS id, topic, msg_time, regexp_replace(replace(substr(tree.fullkey, 3), '"', ''), '\[\d+\]', '[]', 'g') AS path,
         CASE tree.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM used, json_tree(used.value) AS tree WHERE tree.fullkey <> '$'),
totals AS (SELECT topic, count(*) AS total FROM used GROUP BY topic)
SELECT topic, path, json_type, count(*) AS messages, count(*) / any_value(total) AS share, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM fields JOIN totals USING (topic) GROUP BY topic, path, json_type
