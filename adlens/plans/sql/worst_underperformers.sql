-- The ten lowest-ROAS campaigns among those with two or more flags.
SELECT campaign_id, channel, campaign_type, ctr, cvr, roas, underperforming_flags, performance_tier
FROM master WHERE underperforming_flags >= 2
ORDER BY roas ASC NULLS LAST, campaign_id LIMIT 10
