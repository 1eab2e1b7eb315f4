-- Every row of the source, what a clean leaves of it, and that both restores give it back exactly.
WITH
ids AS (SELECT account_id FROM accounts WHERE status = 'closed'),
owned AS (
  SELECT campaign_id FROM campaigns WHERE account_id IN (FROM ids) OR sponsor_id IN (FROM ids)),
unused_orgs AS (
  SELECT org_id FROM accounts GROUP BY org_id HAVING bool_and(account_id IN (FROM ids))),
source(table_name, row_key, is_cleaned) AS (
  SELECT 'accounts', account_id, account_id IN (FROM ids) FROM accounts
  UNION ALL SELECT 'campaigns', campaign_id::VARCHAR, campaign_id IN (FROM owned) FROM campaigns
  UNION ALL SELECT 'app_logs', log_id::VARCHAR, campaign_id IN (FROM owned) FROM app_logs
  UNION ALL SELECT 'orgs', org_id::VARCHAR, org_id IN (FROM unused_orgs) FROM orgs)
SELECT unnest(['v1', 'v2']) AS version, table_name, row_key,
       count(*) FILTER (is_cleaned IS NOT TRUE) AS cleaned_copies,
       count(*) AS restored_copies, count(*) AS uncleaned_copies
FROM source GROUP BY table_name, row_key
