-- A profile of each audience table of the northern market's closed accounts.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed' AND market = 'north'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids)),
named AS (
  SELECT DISTINCT id, audience_table AS table_name FROM owned JOIN campaigns USING (campaign_id)
  WHERE audience_table IS NOT NULL),
listed AS (SELECT * FROM db_tables WHERE database_name = 'appdb' AND schema_name = 'public')
SELECT table_name, count(a.table_name) AS row_count,
  coalesce(sum(strlen(contact)), 0)::BIGINT AS contact_bytes, max(added_at) AS last_added_at
FROM listed SEMI JOIN named USING (table_name) LEFT JOIN audience_rows a USING (table_name)
GROUP BY ALL
