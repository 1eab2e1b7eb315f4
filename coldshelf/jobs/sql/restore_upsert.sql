-- The live campaigns rolled back to the newest backup.
WITH
ids AS (
  SELECT DISTINCT id FROM archive_catalog
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
chosen AS (
  SELECT * FROM dumps QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY id) = 1),
archived AS (SELECT * EXCLUDE (backup_name, id) FROM chosen)
SELECT a.campaign_id, a.state, a.budget, a.updated_at,
  CASE WHEN c.campaign_id IS NULL THEN 'inserted'
    WHEN a IS NOT DISTINCT FROM c THEN 'unchanged' ELSE 'updated' END AS action
FROM archived a LEFT JOIN campaigns c ON a.campaign_id = c.campaign_id
UNION ALL SELECT campaign_id, state, budget, updated_at, 'kept'
FROM campaigns ANTI JOIN archived USING (campaign_id)
