WITH ok AS (
  SELECT *, CASE WHEN epoch_us(fetched_at) % 1000000 = 0
                 THEN strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00')
                 ELSE strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS et
  FROM detail_responses WHERE http_status = 200 AND data_type IN ('issues', 'pulls')
)
SELECT response_id, md5(CAST(repo_id AS VARCHAR) || ':' || data_type || ':' || et) AS record_id, repo_id, data_type,
       body AS payload, '20260201000000_' || CAST(epoch_ms(fetched_at) AS VARCHAR) AS crawl_batch, et AS event_time,
       fetched_at AS _insert_time
FROM ok
