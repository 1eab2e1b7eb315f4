-- Each distinct version of an archived campaign, and who holds it.
SELECT campaign_id, min(backup_name) AS first_backup,
  first(id ORDER BY backup_name, id) AS first_id, max(backup_name) AS last_backup, state,
  updated_at, count(*) AS copies
FROM archived_campaigns
GROUP BY campaign_id, account_id, sponsor_id, cloned_from, title, state, budget, starts_on,
  created_at, updated_at, tags, pacing, options, icon, audience_table
