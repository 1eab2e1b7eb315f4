-- The keys that a strict restore of the newest backup would repeat.
WITH
ids AS (
  SELECT DISTINCT id FROM archive_catalog
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
holders AS (
  SELECT campaign_id, count(*) AS dump_count, min(id) AS first_id FROM dumps GROUP BY ALL)
SELECT *, campaign_id IN (SELECT campaign_id FROM campaigns) AS in_target
FROM holders WHERE campaign_id IN (SELECT campaign_id FROM campaigns) OR dump_count > 1
