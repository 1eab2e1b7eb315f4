-- Whether each layer's bucket name is valid.
SELECT DISTINCT site, priority, value AS bucket,
  coalesce(regexp_full_match(value, '[a-z0-9.-]{3,63}')
    AND NOT regexp_full_match(value, '\d+\.\d+\.\d+\.\d+'), false) AS is_valid
FROM config_entries WHERE key = 'Aws.Bucket'
