WITH latest AS (
  SELECT repo_id, fetched_at, body FROM detail_responses
  WHERE data_type = 'contributors' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, response_id DESC) = 1),
people AS (SELECT repo_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS person FROM latest),
summed AS (
  SELECT repo_id, fetched_at, person ->> '$.login' AS login, CAST(sum(CAST(person ->> '$.contributions' AS BIGINT)) AS BIGINT) AS contributions
  FROM people WHERE json_type(person, '$.login') = 'VARCHAR' AND json_type(person, '$.contributions') IN ('UBIGINT', 'BIGINT') GROUP BY 1, 2, 3)
SELECT repo_id, login, contributions, contributions / nullif(sum(contributions) OVER (PARTITION BY repo_id), 0) AS share,
       row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, login) AS rank_no,
       count(*) OVER (PARTITION BY repo_id) AS contributor_count, fetched_at
FROM summed
