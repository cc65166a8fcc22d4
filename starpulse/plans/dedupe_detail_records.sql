SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY _insert_time ASC, crawl_batch ASC NULLS FIRST, repo_id ASC NULLS FIRST, data_type ASC NULLS FIRST, event_time ASC NULLS FIRST, payload ASC NULLS FIRST) AS rn
  FROM api_raw_details WHERE record_id IS NOT NULL AND repo_id IS NOT NULL AND _insert_time IS NOT NULL
) WHERE rn = 1
