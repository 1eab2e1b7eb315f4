-- The folders with objects that no catalog entry points to.
WITH
levels AS (
  SELECT *, unnest(range(1, len(parts))) AS depth
  FROM (SELECT *, string_split(object_key, '/') AS parts FROM store_objects)),
below AS (SELECT *, array_to_string(parts[:depth], '/') AS prefix FROM levels),
covered AS (SELECT object_key FROM below SEMI JOIN archive_catalog USING (prefix))
SELECT prefix AS folder, count(*) AS object_count, sum(size_bytes)::BIGINT AS bytes,
  max(modified_at) AS last_modified_at
FROM below ANTI JOIN covered USING (object_key)
WHERE depth = 4 AND parts[2] = 'chapters' AND parts[1] IN (SELECT backup_name FROM archive_catalog)
GROUP BY ALL
