-- The outcome of restoring each reopened account into the live table.
WITH
ids AS (
  SELECT DISTINCT id FROM archive_catalog
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
requested AS (SELECT account_id AS id FROM accounts WHERE status = 'reopened'),
blocked AS (SELECT id FROM dumps SEMI JOIN campaigns USING (campaign_id)),
added AS (
  SELECT min(id) AS id FROM dumps SEMI JOIN requested USING (id) ANTI JOIN blocked USING (id)
  GROUP BY campaign_id)
SELECT id,
  CASE WHEN id NOT IN (SELECT id FROM ids) THEN 'not_catalogued'
    WHEN id IN (SELECT id FROM blocked) THEN 'conflict' ELSE 'restored' END AS outcome,
  (SELECT count(*) FROM dumps WHERE dumps.id = requested.id) AS dump_rows,
  (SELECT count(*) FROM added WHERE added.id = requested.id) AS rows_added
FROM requested
