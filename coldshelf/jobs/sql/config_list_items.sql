-- The items of each effective setting that is a JSON list.
WITH
effective AS (
  SELECT site, key, first(value ORDER BY priority) AS value FROM config_entries GROUP BY site, key),
lists AS (
  SELECT site, key, if(json_valid(value), value, NULL) ->> '$[*]' AS items FROM effective)
SELECT site, key, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item FROM lists
