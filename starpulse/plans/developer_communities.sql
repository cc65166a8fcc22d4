WITH RECURSIVE latest AS (
  SELECT repo_id, fetched_at, body FROM detail_responses
  WHERE data_type = 'contributors' AND http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
  QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, response_id DESC) = 1),
people AS (SELECT repo_id, fetched_at, unnest(from_json(body, '["JSON"]')) AS person FROM latest),
summed AS (
  SELECT repo_id, fetched_at, person ->> '$.login' AS login, CAST(sum(CAST(person ->> '$.contributions' AS BIGINT)) AS BIGINT) AS contributions
  FROM people WHERE json_type(person, '$.login') = 'VARCHAR' AND json_type(person, '$.contributions') IN ('UBIGINT', 'BIGINT') GROUP BY 1, 2, 3),
pairs AS (SELECT DISTINCT repo_id, login FROM summed WHERE repo_id IS NOT NULL),
links AS (SELECT DISTINCT a.repo_id AS a, b.repo_id AS b FROM pairs a JOIN pairs b USING (login)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
placed AS (SELECT a AS repo_id, min(b) AS community_id FROM reached GROUP BY a),
sizes AS (SELECT community_id, count(DISTINCT repo_id) AS repo_cnt, count(DISTINCT login) AS contributor_cnt FROM placed JOIN pairs USING (repo_id) GROUP BY 1),
shared AS (SELECT repo_id, count(*) FILTER (repos > 1) AS shared_cnt FROM (SELECT repo_id, count(*) OVER (PARTITION BY login) AS repos FROM pairs) GROUP BY 1)
SELECT repo_id, community_id, repo_cnt, contributor_cnt, shared_cnt FROM placed JOIN sizes USING (community_id) JOIN shared USING (repo_id)
