-- The rows in each dump of the chapters closed, failures and frozen.
WITH
ids AS (
  SELECT status AS chapter, account_id AS id FROM accounts WHERE status IN ('closed', 'frozen')
  UNION SELECT 'failures', account_id FROM campaigns
  WHERE state = 'failed' AND account_id IS NOT NULL),
stored AS (
  SELECT account_id AS id, 'campaigns' AS step FROM campaigns
  UNION ALL SELECT account_id, 'app_logs' FROM campaigns JOIN app_logs USING (campaign_id)
  UNION ALL SELECT account_id, 'accounts' FROM accounts
  UNION ALL SELECT account_id, 'orgs' FROM accounts JOIN orgs USING (org_id))
SELECT chapter, id, step, count(stored.id) AS row_count
FROM (SELECT *, unnest(['campaigns', 'app_logs', 'accounts', 'orgs']) AS step FROM ids)
LEFT JOIN stored USING (id, step)
WHERE step <> 'app_logs' OR chapter = 'failures'
GROUP BY ALL
