-- The dumps and templates in the bucket by backup, chapter, id and step.
WITH
objects AS (
  SELECT *, string_split(object_key, '/') AS parts,
    split_part(object_key, '/', 1) || '/index.db' IN (SELECT object_key FROM store_objects) AS by_id,
    regexp_extract(object_key, '[.](dump|sql)$', 1) AS kind
  FROM store_objects)
SELECT object_key, parts[1] AS backup_name, parts[2] AS area, parts[3] AS chapter,
  if(by_id, parts[4], NULL) AS id, if(by_id, left(parts[5], -len(kind) - 1), parts[4]) AS step,
  kind, size_bytes
FROM objects
WHERE len(parts) = 5 AND parts[2] IN ('chapters', 'hook') AND kind <> ''
  AND [part FOR part IN parts IF part = '' OR starts_with(part, '_')] = []
