-- Each catalogued account's dumps in the order of a restore.
WITH
prefixes AS (SELECT DISTINCT prefix FROM archive_catalog WHERE chapters = 'accounts'),
dumps AS (
  SELECT size_bytes,
    unnest(regexp_extract(object_key, '(?s)^(.*)/([^/_][^/]*)\.dump$', ['prefix', 'table_name']))
  FROM store_objects)
SELECT prefix, table_name, size_bytes,
  coalesce(list_position(['orgs', 'accounts', 'campaigns', 'app_logs'], table_name), 5) AS position,
  if(position < 5, 'append', 'whole_table') AS mode
FROM dumps JOIN prefixes USING (prefix) WHERE table_name <> ''
