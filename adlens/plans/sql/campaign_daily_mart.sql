-- Both facts' cleaned rows summed per funded campaign and day, with the trailing week.
SELECT d.*, round_even(CAST(revenue_7d AS DOUBLE) / nullif(CAST(spend_7d AS DOUBLE), 0) * 100.0, 0) / 100.0 AS roas_7d
FROM (
    SELECT f.campaign_id, f.date, c.channel, c.campaign_type, c.region,
        f.impressions, f.clicks, f.spend, f.conversions, f.revenue,
        round_even(CAST(f.clicks AS DOUBLE) / nullif(f.impressions, 0) * 10000.0, 0) / 10000.0 AS ctr,
        round_even(CAST(f.conversions AS DOUBLE) / nullif(f.clicks, 0) * 10000.0, 0) / 10000.0 AS cvr,
        round_even(CAST(f.revenue AS DOUBLE) / nullif(CAST(f.spend AS DOUBLE), 0) * 100.0, 0) / 100.0 AS roas,
        CASE WHEN f.date IS NOT NULL THEN sum(f.spend) OVER week END AS spend_7d,
        CASE WHEN f.date IS NOT NULL THEN sum(f.revenue) OVER week END AS revenue_7d
    FROM (
        SELECT campaign_id, date,
            CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
            CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS spend,
            CAST(coalesce(sum(conversions), 0) AS BIGINT) AS conversions,
            CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,2)) AS revenue
        FROM (
            SELECT campaign_id, date, impressions, clicks, spend_usd AS spend, NULL AS conversions, NULL AS revenue FROM clean_ads
            UNION ALL
            SELECT campaign_id, date, NULL, NULL, NULL, conversions, revenue_usd FROM clean_conversions
        ) rows_of_both
        GROUP BY campaign_id, date
    ) f
    JOIN clean_campaigns c ON c.campaign_id = f.campaign_id
    WINDOW week AS (PARTITION BY f.campaign_id ORDER BY f.date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
) d
