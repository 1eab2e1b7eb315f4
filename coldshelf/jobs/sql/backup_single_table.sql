-- Every campaign, with its nested and binary values spelled out.
SELECT campaign_id, account_id, title, budget, starts_on, updated_at, options,
  len(tags)::INT AS tag_count,
  if(tags = [], '', array_to_string([coalesce(tag, '?') FOR tag IN tags], '|')) AS tag_text,
  pacing IS NOT NULL AS has_pacing, pacing.daily_cap, pacing.weight, hex(icon) AS icon_hex
FROM campaigns
