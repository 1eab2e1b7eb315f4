-- The campaigns and logs that no account owns.
WITH
ids AS (SELECT account_id AS id FROM accounts),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
unowned AS (
  SELECT 'campaigns' AS table_name, campaign_id AS row_key,
    if(coalesce(account_id, sponsor_id) IS NULL, 'no_parent', 'unknown_parent') AS reason
  FROM campaigns ANTI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'app_logs', log_id,
    CASE WHEN campaign_id IS NULL THEN 'no_parent'
      WHEN campaign_id IN (SELECT campaign_id FROM campaigns) THEN 'parent_unreachable'
      ELSE 'unknown_parent' END
  FROM app_logs ANTI JOIN owned USING (campaign_id))
SELECT *, count(*) AS copies FROM unowned GROUP BY ALL
