-- The oldest closed accounts that hold half of the closed accounts' log text.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
sized AS (
  SELECT id, ids.created_at, coalesce(sum(strlen(message)), 0)::BIGINT AS bytes
  FROM ids LEFT JOIN campaigns ON account_id = id LEFT JOIN app_logs USING (campaign_id)
  GROUP BY ALL)
SELECT id, row_number() OVER by_age AS position, bytes,
  (sum(bytes) OVER by_age)::BIGINT AS running_bytes
FROM sized
WINDOW by_age AS (ORDER BY created_at NULLS LAST, id)
QUALIFY 2 * (running_bytes - bytes) < sum(bytes) OVER ()
