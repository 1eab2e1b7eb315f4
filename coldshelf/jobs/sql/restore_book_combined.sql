-- Each table's rows after a clean, and after the restore that undoes it.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
marked AS (
  SELECT 'accounts' AS table_name, account_id AS row_key, status = 'closed' AS is_owned
  FROM accounts
  UNION ALL SELECT 'campaigns', campaign_id::VARCHAR, campaign_id IN (SELECT campaign_id FROM owned)
  FROM campaigns
  UNION ALL SELECT 'app_logs', log_id::VARCHAR, campaign_id IN (SELECT campaign_id FROM owned)
  FROM app_logs)
SELECT table_name, count(*) FILTER (is_owned IS NOT TRUE) AS rows_before,
  count(*) FILTER (is_owned) AS rows_restored, count(*) AS rows_after,
  count(DISTINCT row_key) AS keys_after
FROM marked GROUP BY ALL
