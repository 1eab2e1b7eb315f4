-- The rows in each dump of a backup of all accounts, after some have been erased from it.
WITH
staying AS (SELECT account_id AS id, org_id FROM accounts WHERE status IS DISTINCT FROM 'erase'),
kept AS (
  SELECT * FROM campaigns ANTI JOIN (FROM accounts WHERE status = 'erase') USING (account_id)),
owners AS (
  SELECT account_id AS id, campaign_id FROM kept UNION SELECT sponsor_id, campaign_id FROM kept)
SELECT id, 'campaigns' AS step, count(campaign_id) AS row_count
FROM staying LEFT JOIN owners USING (id) GROUP BY id
UNION ALL SELECT id, 'app_logs', count(log_id)
FROM staying LEFT JOIN owners USING (id) LEFT JOIN app_logs USING (campaign_id) GROUP BY id
UNION ALL SELECT id, 'accounts', 1 FROM staying
UNION ALL SELECT id, 'orgs', count(orgs.org_id)
FROM staying LEFT JOIN orgs USING (org_id) GROUP BY id
