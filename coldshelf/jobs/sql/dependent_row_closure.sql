-- The closed accounts' campaigns and their clones at any remove.
WITH RECURSIVE
roots AS (
  SELECT campaign_id FROM campaigns JOIN accounts USING (account_id) WHERE status = 'closed'),
walk AS (
  SELECT campaign_id, campaign_id AS root_id, 0 AS hops FROM roots
  UNION ALL SELECT c.campaign_id, root_id, hops + 1
  FROM walk JOIN campaigns c ON c.cloned_from = walk.campaign_id
  WHERE c.campaign_id NOT IN (FROM roots))
SELECT * FROM walk
