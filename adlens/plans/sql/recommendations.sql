-- The three recommended actions built from the executive summary.
SELECT 1 AS item, 'Reallocate budget from ' || worst_channel || ' to ' || best_channel || '. ' || best_channel || ' delivers highest ROAS consistently.' AS text FROM (
    SELECT
        (SELECT channel FROM (SELECT channel, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
            FROM master WHERE channel IS NOT NULL AND roas IS NOT NULL GROUP BY channel) c ORDER BY m DESC, channel LIMIT 1) AS best_channel,
        (SELECT channel FROM (SELECT channel, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
            FROM master WHERE channel IS NOT NULL AND roas IS NOT NULL GROUP BY channel) c ORDER BY m ASC, channel LIMIT 1) AS worst_channel
) s1
UNION ALL
SELECT 2, 'Pause ' || CAST(count(*) FILTER (WHERE underperforming_flags >= 2) AS VARCHAR) || ' flagged campaigns immediately. Estimated spend recovery: $'
    || format('{:,.0f}', CAST(coalesce(sum(CASE WHEN roas < 1 THEN total_spend END), 0) AS DECIMAL(38,2)))
FROM master
UNION ALL
SELECT 3, 'Scale ' || (SELECT campaign_type FROM (SELECT campaign_type, CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (count(roas) * 100.0) AS m
        FROM master WHERE campaign_type IS NOT NULL AND roas IS NOT NULL GROUP BY campaign_type) t ORDER BY m DESC, campaign_type LIMIT 1)
    || ' campaigns — highest conversion efficiency across all channels. Increase budget by 20%.'
