-- Each account's line through its twelve monthly log volumes of 2024.
WITH
monthly AS (
  SELECT account_id, month(logged_at) AS m, sum(strlen(message)) AS bytes
  FROM app_logs JOIN campaigns USING (campaign_id)
  WHERE year(logged_at) = 2024 AND account_id IS NOT NULL GROUP BY ALL),
points AS (
  SELECT account_id, m, coalesce(bytes, 0) AS bytes
  FROM (SELECT DISTINCT account_id, unnest(range(1, 13)) AS m FROM monthly)
  LEFT JOIN monthly USING (account_id, m))
SELECT account_id, sum(bytes)::BIGINT AS year_bytes, regr_slope(bytes, m) AS monthly_growth,
  greatest(regr_intercept(bytes, m) + 13 * regr_slope(bytes, m), 0) AS forecast_bytes
FROM points GROUP BY account_id
