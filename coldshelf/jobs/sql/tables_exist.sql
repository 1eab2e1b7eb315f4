-- Where the audience tables that campaigns name are listed.
WITH
needed AS (
  SELECT audience_table AS table_name, count(*) AS campaign_count FROM campaigns
  WHERE audience_table IS NOT NULL GROUP BY ALL)
SELECT table_name, campaign_count, count(*) FILTER (schema_name = 'public') > 0 AS is_present,
  count(*) FILTER (schema_name <> 'public') AS other_schemas
FROM needed LEFT JOIN (FROM db_tables WHERE database_name = 'appdb') USING (table_name)
GROUP BY table_name, campaign_count
