-- The campaigns that differ between the September backup and the newest one.
WITH
ids AS (
  SELECT id FROM archive_catalog
  WHERE chapters = 'accounts' AND backup_name IN ('bk-2024-09', 'bk-2024-12')
  GROUP BY id HAVING count(DISTINCT backup_name) = 2),
dumps AS (SELECT * FROM archived_campaigns SEMI JOIN ids USING (id)),
pairs AS (
  SELECT id, campaign_id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
      AS change,
    concat_ws(',',
      if(a.account_id IS DISTINCT FROM b.account_id, 'account_id', NULL),
      if(a.sponsor_id IS DISTINCT FROM b.sponsor_id, 'sponsor_id', NULL),
      if(a.cloned_from IS DISTINCT FROM b.cloned_from, 'cloned_from', NULL),
      if(a.title IS DISTINCT FROM b.title, 'title', NULL),
      if(a.state IS DISTINCT FROM b.state, 'state', NULL),
      if(a.budget IS DISTINCT FROM b.budget, 'budget', NULL),
      if(a.starts_on IS DISTINCT FROM b.starts_on, 'starts_on', NULL),
      if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
      if(a.updated_at IS DISTINCT FROM b.updated_at, 'updated_at', NULL),
      if(a.tags IS DISTINCT FROM b.tags, 'tags', NULL),
      if(a.pacing IS DISTINCT FROM b.pacing, 'pacing', NULL),
      if(a.options IS DISTINCT FROM b.options, 'options', NULL),
      if(a.icon IS DISTINCT FROM b.icon, 'icon', NULL),
      if(a.audience_table IS DISTINCT FROM b.audience_table, 'audience_table', NULL)) AS names
  FROM (FROM dumps WHERE backup_name = 'bk-2024-09') a
  FULL JOIN (FROM dumps WHERE backup_name = 'bk-2024-12') b USING (id, campaign_id))
SELECT id, campaign_id, change, if(change = 'changed', names, NULL) AS changed_columns
FROM pairs WHERE change <> 'changed' OR names <> ''
