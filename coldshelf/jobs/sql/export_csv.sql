-- Every log with the account of its campaign.
SELECT log_id, campaign_id, account_id, logged_at, level, message, elapsed_ms
FROM app_logs LEFT JOIN campaigns USING (campaign_id)
