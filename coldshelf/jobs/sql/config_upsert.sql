-- The local settings after the overrides have been merged in.
WITH
old AS (SELECT DISTINCT site, key, value FROM config_entries WHERE priority = 2),
new AS (SELECT DISTINCT site, key, value FROM config_entries WHERE priority = 0)
SELECT site, key, if(new.key IS NULL, old.value, new.value) AS value,
  CASE WHEN old.key IS NULL THEN 'inserted' WHEN new.key IS NULL THEN 'kept'
    WHEN old.value IS DISTINCT FROM new.value THEN 'updated' ELSE 'unchanged' END AS action
FROM old FULL JOIN new USING (site, key)
