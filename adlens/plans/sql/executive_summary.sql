-- Best and worst channel and best type by unrounded mean ROAS (ties to the first name), underperformers and wasted spend.
SELECT
    (SELECT channel FROM (SELECT channel, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
        FROM master WHERE channel IS NOT NULL AND roas IS NOT NULL GROUP BY channel) c ORDER BY m DESC, channel LIMIT 1) AS best_channel,
    (SELECT channel FROM (SELECT channel, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
        FROM master WHERE channel IS NOT NULL AND roas IS NOT NULL GROUP BY channel) c ORDER BY m ASC, channel LIMIT 1) AS worst_channel,
    (SELECT campaign_type FROM (SELECT campaign_type, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
        FROM master WHERE campaign_type IS NOT NULL AND roas IS NOT NULL GROUP BY campaign_type) t ORDER BY m DESC, campaign_type LIMIT 1) AS best_type,
    count(*) FILTER (WHERE underperforming_flags >= 2) AS underperformers,
    CAST(coalesce(sum(CASE WHEN roas < 1 THEN total_spend END), 0) AS DECIMAL(38,2)) AS estimated_waste
FROM master
