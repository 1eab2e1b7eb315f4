-- The INSERT statement of every log.
SELECT log_id,
  'INSERT INTO "app_logs" (log_id, campaign_id, logged_at, level, message) VALUES ('
  || array_to_string([
    coalesce('''' || replace(nullif(text, ''), '''', '''''') || '''', 'NULL')
    FOR text IN [log_id::VARCHAR, campaign_id::VARCHAR, logged_at::VARCHAR, level, message]], ', ')
  || ');' AS statement
FROM app_logs
