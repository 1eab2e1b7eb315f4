-- The dumps of catalogued accounts that are lost or empty.
WITH
prefixes AS (SELECT DISTINCT prefix FROM archive_catalog WHERE chapters = 'accounts')
SELECT prefix, step, if(size_bytes IS NULL, 'missing', 'empty') AS problem
FROM (SELECT *, unnest(['campaigns', 'app_logs', 'accounts', 'orgs']) AS step FROM prefixes)
LEFT JOIN store_objects ON object_key = prefix || '/' || step || '.dump'
WHERE coalesce(size_bytes, 0) = 0
