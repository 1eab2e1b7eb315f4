-- Each step's size over all closed accounts, and each hook's per account.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
sized_campaigns AS (
  SELECT *,
    if(campaign_id IS NULL, 0, 8) + if(cloned_from IS NULL, 0, 8)
    + if(budget IS NULL, 0, 8) + if(created_at IS NULL, 0, 8)
    + if(updated_at IS NULL, 0, 8) + if(pacing.weight IS NULL, 0, 8)
    + if(starts_on IS NULL, 0, 4) + if(pacing.daily_cap IS NULL, 0, 4)
    + coalesce(strlen(account_id), 0) + coalesce(strlen(sponsor_id), 0)
    + coalesce(strlen(title), 0) + coalesce(strlen(state), 0)
    + coalesce(strlen(options), 0) + coalesce(strlen(audience_table), 0)
    + coalesce(octet_length(icon), 0) + coalesce(strlen(array_to_string(tags, '')), 0) AS bytes
  FROM campaigns),
sized_app_logs AS (
  SELECT *,
    if(log_id IS NULL, 0, 8) + if(campaign_id IS NULL, 0, 8)
    + if(logged_at IS NULL, 0, 8) + if(received_at IS NULL, 0, 8)
    + if(elapsed_ms IS NULL, 0, 4) + coalesce(strlen(level), 0)
    + coalesce(strlen(message), 0) + coalesce(strlen(trace_id), 0) AS bytes
  FROM app_logs),
sized_accounts AS (
  SELECT *,
    if(org_id IS NULL, 0, 8) + if(created_at IS NULL, 0, 8)
    + if(tier IS NULL, 0, 4) + if(is_trial IS NULL, 0, 1)
    + coalesce(strlen(account_id), 0) + coalesce(strlen(name), 0)
    + coalesce(strlen(email), 0) + coalesce(strlen(status), 0)
    + coalesce(strlen(market), 0) + coalesce(strlen(referrer), 0) AS bytes
  FROM accounts),
sized_orgs AS (
  SELECT *,
    if(org_id IS NULL, 0, 8) + if(parent_org_id IS NULL, 0, 8)
    + if(created_at IS NULL, 0, 8) + coalesce(strlen(name), 0)
    + coalesce(strlen(notes), 0) AS bytes
  FROM orgs),
report AS (
  SELECT 'partial' AS type, 'campaigns' AS table_name, '' AS id,
    coalesce(sum(bytes), 0)::BIGINT AS bytes
  FROM sized_campaigns SEMI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'partial', 'app_logs', '', coalesce(sum(bytes), 0)::BIGINT
  FROM sized_app_logs SEMI JOIN owned USING (campaign_id)
  UNION ALL SELECT 'hook/partial', 'accounts', id, bytes
  FROM ids JOIN sized_accounts ON account_id = id
  UNION ALL SELECT 'hook/partial', 'orgs', id, coalesce(bytes, 0)
  FROM ids JOIN accounts ON account_id = id LEFT JOIN sized_orgs USING (org_id)),
scaled AS (
  SELECT *, len([k FOR k IN range(1, 6) IF bytes >= 1024 ** k]) AS unit FROM report)
SELECT * EXCLUDE (unit),
  rtrim(rtrim(printf('%.2f', bytes / 1024 ** unit), '0'), '.')
    || ' ' || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][unit + 1] AS size
FROM scaled WHERE EXISTS (FROM ids)
