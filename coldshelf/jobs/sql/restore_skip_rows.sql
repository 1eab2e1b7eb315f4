-- The live campaigns and those that only the newest backup still has.
WITH
ids AS (
  SELECT DISTINCT id FROM archive_catalog
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
chosen AS (
  SELECT * FROM dumps QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY id) = 1)
SELECT campaign_id, state, budget, updated_at, NULL::VARCHAR AS restored_from FROM campaigns
UNION ALL SELECT campaign_id, state, budget, updated_at, id
FROM chosen ANTI JOIN campaigns USING (campaign_id)
