WITH latest AS (
  SELECT config_key, config_value, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY config_key ORDER BY updated_at DESC) AS rn FROM config_updates
  ) WHERE rn = 1
)
SELECT COALESCE(t.config_key, u.config_key) AS config_key,
       CASE WHEN u.config_key IS NOT NULL THEN u.config_value ELSE t.config_value END AS config_value,
       t.description,
       CASE WHEN u.config_key IS NOT NULL THEN u.updated_at ELSE t.updated_at END AS updated_at
FROM crawler_config t FULL OUTER JOIN latest u ON t.config_key = u.config_key
