-- The text catalogs as one typed catalog without repeats.
WITH
timed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(
      created_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
    THEN try_cast(created_at AS TIMESTAMP) END AS created_at)
  FROM archive_catalog)
SELECT backup_name, chapters, id, min(prefix) AS prefix, min(created_at) AS created_at,
  min(market) AS market, min(tier) AS tier, count(*) AS source_rows,
  count(*) - count(created_at) AS bad_times
FROM timed GROUP BY backup_name, chapters, id
