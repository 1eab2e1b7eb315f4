-- Every backup in the bucket with its layout, completeness and size.
WITH
objects AS (
  SELECT *, split_part(object_key, '/', 1) AS backup_name FROM store_objects
  WHERE contains(object_key, '/')),
report AS (
  SELECT backup_name, if(bool_or(object_key = backup_name || '/index.db'), 'v2', 'v1') AS layout,
    bool_or(object_key = backup_name || '/appendix.yaml') AS has_manifest,
    count(*) AS object_count, count(*) FILTER (ends_with(object_key, '.dump')) AS dump_count,
    sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS last_modified_at
  FROM objects GROUP BY backup_name),
scaled AS (
  SELECT *, len([k FOR k IN range(1, 6) IF bytes >= 1024 ** k]) AS unit FROM report)
SELECT * EXCLUDE (unit),
  rtrim(rtrim(printf('%.2f', bytes / 1024 ** unit), '0'), '.')
    || ' ' || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][unit + 1] AS size
FROM scaled
