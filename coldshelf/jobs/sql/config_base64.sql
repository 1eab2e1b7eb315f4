-- Every setting in Base64, and decoded where it is Base64 itself.
WITH
entries AS (SELECT DISTINCT site, priority, key, value FROM config_entries),
checked AS (
  SELECT *, regexp_full_match(value, '[A-Za-z0-9+/]*={0,2}') AND len(value) % 4 = 0 AS is_strict
  FROM entries)
SELECT site, priority, key, base64(encode(value)) AS encoded,
  hex(from_base64(if(is_strict, value, NULL))) AS decoded_hex
FROM checked
