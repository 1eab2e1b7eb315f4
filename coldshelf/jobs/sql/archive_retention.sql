-- The entries behind each id's two latest backups, with their objects.
WITH
levels AS (
  SELECT *, unnest(range(1, len(parts))) AS depth
  FROM (SELECT *, string_split(object_key, '/') AS parts FROM store_objects)),
below AS (SELECT *, array_to_string(parts[:depth], '/') AS prefix FROM levels),
entries AS (
  SELECT *, dense_rank() OVER (PARTITION BY chapters, id ORDER BY backup_name DESC) - 1
    AS newer_backups
  FROM archive_catalog),
objects AS (
  SELECT DISTINCT chapters, id, backup_name, newer_backups, object_key, size_bytes
  FROM entries LEFT JOIN below USING (prefix) WHERE newer_backups >= 2)
SELECT chapters, id, backup_name, newer_backups, count(object_key) AS object_count,
  coalesce(sum(size_bytes), 0)::BIGINT AS bytes
FROM objects GROUP BY ALL
