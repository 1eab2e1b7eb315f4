-- What a clean takes out for each possible end month.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed' AND created_at IS NOT NULL),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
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
parts AS (
  SELECT campaign_id, false AS is_log, bytes FROM sized_campaigns
  UNION ALL SELECT campaign_id, true, bytes FROM sized_app_logs),
months AS (SELECT id, date_trunc('month', created_at)::DATE AS month FROM ids),
earliest AS (
  SELECT campaign_id, min(month) AS month FROM owners JOIN months USING (id) GROUP BY ALL),
monthly AS (
  SELECT month, id_count, count(bytes) AS row_count, coalesce(sum(bytes), 0)::BIGINT AS bytes
  FROM (SELECT month, count(*) AS id_count FROM months GROUP BY ALL)
  LEFT JOIN earliest USING (month) LEFT JOIN parts USING (campaign_id) GROUP BY month, id_count)
SELECT *, (sum(bytes) OVER (ORDER BY month))::BIGINT AS running_bytes FROM monthly
