-- One delivery summary per campaign of the cleaned ad rows.
SELECT campaign_id,
    sum(impressions) AS total_impressions,
    sum(clicks) AS total_clicks,
    sum(spend_usd) AS total_spend,
    CAST(sum(CAST(round_even(ctr * 10000.0, 0) AS BIGINT)) AS DOUBLE) / (count(ctr) * 10000.0) AS avg_daily_ctr,
    count(DISTINCT date) AS active_days
FROM clean_ads
GROUP BY campaign_id
