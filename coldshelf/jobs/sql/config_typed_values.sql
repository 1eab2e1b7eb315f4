-- Every setting as a switch, an integer and a float.
WITH
entries AS (SELECT DISTINCT site, priority, key, value FROM config_entries),
trimmed AS (
  SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS word
  FROM entries)
SELECT site, priority, key,
  CASE WHEN lower(word) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
    WHEN coalesce(lower(word), '') IN ('f', 'false', 'n', 'no', 'off', '0', '') THEN false
  END AS as_bool,
  if(regexp_full_match(word, '[+-]?\d+'), try_cast(word AS BIGINT), NULL) AS as_int,
  if(regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(word AS DOUBLE)), try_cast(word AS DOUBLE), NULL) AS as_float
FROM trimmed
