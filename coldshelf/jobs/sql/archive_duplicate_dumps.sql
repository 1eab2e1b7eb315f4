-- Each content that several dumps share, and the bytes lost to it.
SELECT etag, size_bytes, count(*) AS copies,
  count(DISTINCT split_part(object_key, '/', 1)) AS backup_count,
  first(object_key ORDER BY modified_at, object_key) AS keep_key,
  size_bytes * (count(*) - 1) AS wasted_bytes
FROM store_objects
WHERE ends_with(object_key, '.dump') AND etag IS NOT NULL AND size_bytes > 0
GROUP BY etag, size_bytes HAVING count(*) > 1
