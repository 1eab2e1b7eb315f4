-- Each site's effective settings.
SELECT site, key, first(value ORDER BY priority) AS value,
  first(source ORDER BY priority) AS source, min(priority) AS priority,
  count(DISTINCT priority) AS layer_count
FROM config_entries GROUP BY site, key
