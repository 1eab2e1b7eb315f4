-- The audience tables of each closed account with their sizes.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
named AS (
  SELECT DISTINCT id, audience_table AS table_name FROM owned JOIN campaigns USING (campaign_id)
  WHERE audience_table IS NOT NULL),
listed AS (SELECT * FROM db_tables WHERE database_name = 'appdb' AND schema_name = 'public'),
report AS (
  SELECT id, table_name, listed.table_name IS NOT NULL AS is_listed,
    coalesce(total_bytes, 0) AS bytes,
    (sum(coalesce(total_bytes, 0)) OVER ())::BIGINT AS report_bytes
  FROM named LEFT JOIN listed USING (table_name)),
scaled AS (
  SELECT *, len([k FOR k IN range(1, 6) IF bytes >= 1024 ** k]) AS unit FROM report)
SELECT * EXCLUDE (unit),
  rtrim(rtrim(printf('%.2f', bytes / 1024 ** unit), '0'), '.')
    || ' ' || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][unit + 1] AS size
FROM scaled
