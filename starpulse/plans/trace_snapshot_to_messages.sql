WITH messages AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS v FROM crawler_messages WHERE topic = 'repo_trending_obs'),
rows AS (
  SELECT CAST(v ->> '$.repo_id' AS BIGINT) AS repo_id, strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS snapshot_date,
         CASE WHEN json_type(v, '$.repo_name') = 'VARCHAR' THEN v ->> '$.repo_name' END AS repo_name,
         CASE WHEN json_type(v, '$.stars') IN ('UBIGINT', 'BIGINT') THEN CAST(v ->> '$.stars' AS BIGINT) END AS stars,
         CASE WHEN json_type(v, '$.record_id') = 'VARCHAR' THEN v ->> '$.record_id' END AS record_id,
         CASE WHEN json_type(v, '$.crawl_batch') = 'VARCHAR' THEN v ->> '$.crawl_batch' END AS source_batch,
         shard, offset_no, value AS raw_json, msg_time AS etl_time
  FROM messages WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.repo_id') IN ('UBIGINT', 'BIGINT'))
SELECT * FROM rows
QUALIFY row_number() OVER (PARTITION BY repo_id, snapshot_date ORDER BY etl_time DESC, record_id DESC NULLS LAST, shard DESC, offset_no DESC) = 1
