-- What each dump loses when the accounts that asked for it are erased.
WITH
erased AS (SELECT account_id FROM accounts WHERE status = 'erase'),
marked AS (
  SELECT backup_name, id, id IN (FROM erased) OR account_id IN (FROM erased) AS is_removed
  FROM archived_campaigns),
entries AS (
  SELECT DISTINCT backup_name, id FROM archive_catalog
  WHERE chapters = 'accounts' AND id NOT IN (FROM erased))
SELECT backup_name, id, count(*) FILTER (is_removed) AS rows_removed,
  count(*) FILTER (is_removed IS NOT TRUE) AS rows_left, entries.id IS NOT NULL AS in_catalog
FROM marked LEFT JOIN entries USING (backup_name, id)
GROUP BY ALL
