-- The closed accounts under each of three date settings.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed')
SELECT 'range' AS mode, * FROM ids WHERE created_at BETWEEN '2023-01-01' AND '2024-06-30'
UNION ALL SELECT 'open_end', * FROM ids
WHERE created_at BETWEEN '2024-01-01' AND '2024-12-01 01:00:00'
UNION ALL SELECT 'off', * FROM ids
