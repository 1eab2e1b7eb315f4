-- Every folder of the bucket with the objects and bytes below it.
WITH
levels AS (
  SELECT *, unnest(range(1, len(parts))) AS depth
  FROM (SELECT *, string_split(object_key, '/') AS parts FROM store_objects)),
below AS (SELECT *, array_to_string(parts[:depth], '/') AS prefix FROM levels)
SELECT prefix || '/' AS folder, depth::INT AS depth, count(*) AS object_count,
  count(*) FILTER (depth = len(parts) - 1) AS direct_count, sum(size_bytes)::BIGINT AS bytes
FROM below GROUP BY prefix, depth
