-- The due campaigns of the accounts that came through a friend's link.
SELECT account_id, count(*) AS campaign_count, sum(budget)::DECIMAL(22, 2) AS budget_total,
  max(created_at) AS last_created_at
FROM campaigns
WHERE account_id IN (SELECT account_id FROM accounts WHERE referrer = 'src=friend''s link')
  AND created_at BETWEEN '2023-01-01' AND '2024-06-30'
GROUP BY ALL
