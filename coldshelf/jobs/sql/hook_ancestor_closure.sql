-- All orgs above each closed account.
WITH RECURSIVE
walk AS (
  SELECT account_id AS id, org_id, parent_org_id, [org_id] AS visited
  FROM accounts JOIN orgs USING (org_id) WHERE status = 'closed'
  UNION ALL SELECT id, orgs.org_id, orgs.parent_org_id, list_append(visited, orgs.org_id)
  FROM walk JOIN orgs ON orgs.org_id = walk.parent_org_id
  WHERE NOT list_contains(visited, orgs.org_id))
SELECT id, org_id, (len(visited) - 1)::INT AS depth FROM walk
