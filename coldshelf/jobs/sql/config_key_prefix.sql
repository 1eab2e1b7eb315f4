-- The Postgres section of every layer.
WITH
entries AS (SELECT DISTINCT site, priority, key, value FROM config_entries)
SELECT *, if(starts_with(key, 'Postgres.'), key[10:], NULL) AS sub_key,
  NOT starts_with(key || '.', 'Postgres.') AS is_left,
  bool_or(NOT is_left) OVER (PARTITION BY site, priority) AS layer_has_prefix
FROM entries
