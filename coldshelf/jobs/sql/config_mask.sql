-- Every setting with its secrets hidden.
WITH
entries AS (SELECT DISTINCT site, priority, key, value FROM config_entries),
urls AS (
  SELECT *, regexp_matches(key, 'secret|password|passwd|pwd|token', 'i') AS is_protected,
    unnest(regexp_extract(
      value, '(?s)^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)@(.*)$', ['scheme', 'login', 'rest']))
  FROM entries)
SELECT site, priority, key,
  CASE WHEN is_protected THEN 'key' WHEN contains(login, ':') THEN 'url' ELSE 'none' END AS rule,
  CASE rule WHEN 'key' THEN '******'
    WHEN 'url' THEN scheme || split_part(login, ':', 1) || ':******@' || rest
    ELSE value END AS shown
FROM urls
