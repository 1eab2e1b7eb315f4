-- The rows left after the closed accounts have been cleaned out.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
staying AS (SELECT * FROM accounts ANTI JOIN ids ON account_id = id),
unused_orgs AS (SELECT org_id FROM accounts EXCEPT SELECT org_id FROM staying),
remaining AS (
  SELECT 'accounts' AS table_name, account_id AS row_key FROM staying
  UNION ALL SELECT 'orgs', org_id::VARCHAR FROM orgs ANTI JOIN unused_orgs USING (org_id)
  UNION ALL SELECT 'campaigns', campaign_id::VARCHAR
  FROM campaigns ANTI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'app_logs', log_id::VARCHAR FROM app_logs ANTI JOIN owned USING (campaign_id))
SELECT table_name, row_key, count(*) AS copies FROM remaining GROUP BY ALL
