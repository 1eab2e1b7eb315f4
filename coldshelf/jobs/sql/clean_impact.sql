-- The campaigns that a clean takes from other accounts or leaves dangling.
WITH
ids AS (
  SELECT account_id AS id, created_at FROM accounts
  WHERE status = 'closed'),
owners AS (
  SELECT account_id AS id, campaign_id FROM campaigns
  UNION SELECT sponsor_id, campaign_id FROM campaigns),
owned AS (SELECT * FROM owners WHERE id IN (SELECT id FROM ids))
SELECT campaign_id, 'shared' AS problem, id AS other_account
FROM owners SEMI JOIN owned USING (campaign_id) JOIN accounts ON account_id = id
WHERE status IS DISTINCT FROM 'closed'
UNION ALL SELECT campaign_id, 'broken_clone', NULL
FROM campaigns ANTI JOIN owned USING (campaign_id)
WHERE cloned_from IN (SELECT campaign_id FROM owned)
