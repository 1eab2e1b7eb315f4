-- The rows stored for all due closed accounts together.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed' AND created_at BETWEEN '2023-01-01' AND '2024-06-30'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
stored AS (
  SELECT 'campaigns' AS step, campaign_id::VARCHAR AS row_key, title AS text_value
  FROM campaigns SEMI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'app_logs', log_id::VARCHAR, message
  FROM app_logs SEMI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'accounts', account_id, name FROM accounts SEMI JOIN ids ON account_id = id
  UNION ALL SELECT 'orgs', org_id::VARCHAR, name FROM orgs
  WHERE org_id IN (SELECT org_id FROM accounts JOIN ids ON account_id = id))
SELECT step, row_key, if(step IN ('accounts', 'orgs'), 'hook', 'chapters') AS area,
  count(*) AS copies
FROM stored GROUP BY ALL
