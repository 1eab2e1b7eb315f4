-- The accounts of tier 2 that came through a friend's link.
SELECT account_id AS id, created_at FROM accounts
WHERE tier = 2 AND referrer = 'src=friend''s link'
