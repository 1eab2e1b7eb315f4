-- The rows of the accounts of the first period, and of both periods together.
WITH
ids AS (
  SELECT account_id, org_id, created_at <= TIMESTAMP '2023-12-31' AS is_first FROM accounts
  WHERE status = 'closed' AND created_at BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-06-30'),
owned AS (
  SELECT campaign_id, bool_or(is_first) AS is_first
  FROM (SELECT campaign_id, unnest([account_id, sponsor_id]) AS account_id FROM campaigns)
  JOIN ids USING (account_id) GROUP BY campaign_id),
restored(table_name, row_key, is_first) AS (
  SELECT 'accounts', account_id, is_first FROM ids
  UNION ALL SELECT 'campaigns', campaign_id::VARCHAR, is_first FROM owned
  UNION ALL SELECT 'app_logs', log_id::VARCHAR, is_first
  FROM app_logs JOIN owned USING (campaign_id)
  UNION ALL SELECT 'orgs', org_id::VARCHAR, bool_or(is_first)
  FROM orgs JOIN ids USING (org_id) GROUP BY org_id)
SELECT table_name, row_key, count(*) FILTER (is_first) AS first_copies, count(*) AS copies
FROM restored GROUP BY ALL
