-- The campaigns of the newest backup's accounts with a due catalog time.
WITH
timed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(
      created_at, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?)?')
    THEN try_cast(created_at AS TIMESTAMP) END AS created_at)
  FROM archive_catalog),
ids AS (
  SELECT DISTINCT id FROM timed
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'
    AND created_at BETWEEN '2023-01-01' AND '2024-06-30'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
chosen AS (
  SELECT * FROM dumps QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY id) = 1)
SELECT campaign_id, id, state, budget, updated_at FROM chosen
