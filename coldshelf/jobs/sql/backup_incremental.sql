-- Which closed accounts are new or changed, and where their latest dump then lies.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
latest AS (
  SELECT id, max(backup_name) AS backup_name FROM archive_catalog
  WHERE chapters = 'accounts' GROUP BY id),
live AS (
  SELECT id, list((campaign_id, updated_at) ORDER BY campaign_id) AS versions
  FROM owned JOIN campaigns USING (campaign_id) GROUP BY id),
dumped AS (
  SELECT id, list((campaign_id, updated_at) ORDER BY campaign_id) AS versions
  FROM archived_campaigns JOIN latest USING (id, backup_name) GROUP BY id),
judged AS (
  SELECT id, backup_name, coalesce(len(live.versions), 0) AS row_count,
    CASE WHEN backup_name IS NULL THEN 'new'
      WHEN live.versions IS DISTINCT FROM dumped.versions THEN 'changed'
      ELSE 'unchanged' END AS reason
  FROM ids LEFT JOIN latest USING (id) LEFT JOIN live USING (id) LEFT JOIN dumped USING (id))
SELECT id, reason, if(reason = 'unchanged', backup_name, 'bk-2025-01') AS backup_name, row_count
FROM judged
