-- Where the local settings differ from the defaults.
WITH
old AS (SELECT DISTINCT site, key, value FROM config_entries WHERE priority = 2),
new AS (SELECT DISTINCT site, key, value FROM config_entries WHERE priority = 3)
SELECT site, key, old.value AS left_value, new.value AS right_value,
  CASE WHEN new.key IS NULL THEN 'only_left' WHEN old.key IS NULL THEN 'only_right'
    ELSE 'value' END AS difference
FROM old FULL JOIN new USING (site, key)
WHERE difference <> 'value' OR old.value IS DISTINCT FROM new.value
