-- The archived campaigns as of the October backup.
WITH
latest AS (
  SELECT id, max(backup_name) AS backup_name FROM archive_catalog
  WHERE chapters = 'accounts' AND backup_name <= 'bk-2024-10' GROUP BY id)
SELECT campaign_id, backup_name, id, state, updated_at
FROM archived_campaigns JOIN latest USING (id, backup_name)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY backup_name DESC, id) = 1
