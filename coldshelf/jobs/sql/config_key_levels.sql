-- The sections of each site's settings at one and two levels.
SELECT site, levels, array_to_string(string_split(key, '.')[:levels], '.') AS section,
  count(DISTINCT key) AS key_count
FROM (SELECT *, unnest([1, 2]) AS levels FROM config_entries)
GROUP BY ALL
