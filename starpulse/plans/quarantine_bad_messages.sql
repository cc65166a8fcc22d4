WITH m AS (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS trimmed,
         CASE WHEN json_valid(value) THEN json_type(value) END AS jtype
  FROM crawler_messages
)
SELECT topic, shard, offset_no, msg_time, value,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN trimmed = '' THEN 'empty text'
            WHEN trimmed = 'null' THEN 'json null'
            WHEN starts_with(trimmed, '[') THEN 'json array'
            WHEN starts_with(trimmed, '{') THEN 'broken or truncated object'
            ELSE 'not a json object' END AS reason
FROM m
WHERE value IS NULL OR jtype IS NULL OR jtype <> 'OBJECT'
