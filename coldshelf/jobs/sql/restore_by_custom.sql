-- Per backup, the campaigns archived as tier 2 of the northern market.
WITH
entries AS (
  SELECT * FROM archive_catalog WHERE chapters = 'accounts' AND market = 'north' AND tier = '2')
SELECT backup_name, campaign_id, id, state, updated_at
FROM archived_campaigns SEMI JOIN entries USING (backup_name, id)
QUALIFY row_number() OVER (PARTITION BY backup_name, campaign_id ORDER BY id) = 1
