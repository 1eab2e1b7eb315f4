-- How each account's rows in the newest backup agree with its live rows.
WITH
ids AS (
  SELECT DISTINCT id FROM archive_catalog
  WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts'),
dumps AS (
  SELECT * FROM archived_campaigns SEMI JOIN ids USING (id) WHERE backup_name = 'bk-2024-12'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
archived AS (
  SELECT id, campaign_id, struct_pack(*COLUMNS(* EXCLUDE (backup_name, id))) AS old FROM dumps),
live AS (
  SELECT id, campaign_id, c AS new FROM owners JOIN campaigns c USING (campaign_id)),
pairs AS (SELECT * FROM archived FULL JOIN live USING (id, campaign_id)),
counted AS (
  SELECT id, count(old) FILTER (old IS NOT DISTINCT FROM new) AS same_rows,
    count(old) FILTER (new IS NOT NULL AND old IS DISTINCT FROM new) AS changed_rows,
    count(old) FILTER (new IS NULL) AS only_archived, count(new) FILTER (old IS NULL) AS only_live
  FROM ids LEFT JOIN pairs USING (id) GROUP BY id)
SELECT *, changed_rows = 0 AND only_live = 0 AS safe_to_clean FROM counted
