-- The accounts that are connected through shared campaigns.
WITH RECURSIVE
links AS (
  SELECT unnest([account_id, sponsor_id]) AS a, unnest([sponsor_id, account_id]) AS b
  FROM campaigns
  WHERE account_id IN (SELECT account_id FROM accounts)
    AND sponsor_id IN (SELECT account_id FROM accounts)),
reach AS (
  SELECT account_id, account_id AS origin FROM accounts
  UNION SELECT b, origin FROM reach JOIN links ON a = account_id WHERE origin < b),
members AS (SELECT account_id, min(origin) AS group_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
