-- Each funded campaign with its fact summary, without filling.
SELECT k.*, d.total_impressions, d.total_clicks, d.total_spend, d.avg_daily_ctr, d.active_days,
    d.total_conversions, d.total_revenue, d.avg_order_value
FROM clean_campaigns k LEFT JOIN aggregate_daily d ON k.campaign_id = d.campaign_id
