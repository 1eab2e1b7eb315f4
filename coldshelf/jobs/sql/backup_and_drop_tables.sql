-- What becomes of each audience table that a closed account names.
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
counted AS (
  SELECT id, table_name, table_name IN (SELECT table_name FROM listed) AS is_listed,
    (SELECT count(*) FROM audience_rows a WHERE a.table_name = named.table_name) AS row_count
  FROM named)
SELECT id, table_name, if(is_listed, 'archived', 'missing') AS outcome,
  if(is_listed, row_count, NULL) AS archived_rows, if(is_listed, 0, row_count) AS rows_left
FROM counted
