-- One catalog entry for each owner of a failed campaign.
SELECT account_id AS id, 'nightly/chapters/failures/' || account_id AS prefix,
  min(created_at) AS created_at, 'failures' AS chapters, state
FROM campaigns WHERE state = 'failed' AND account_id IS NOT NULL
GROUP BY account_id, state
