-- Ad rollup left-joined to the conversion rollup; missing conversions and revenue are 0.
SELECT a.campaign_id, a.total_impressions, a.total_clicks, a.total_spend, a.avg_daily_ctr, a.active_days,
    coalesce(c.total_conversions, 0) AS total_conversions,
    coalesce(c.total_revenue, 0) AS total_revenue,
    c.avg_order_value
FROM rollup_ads a LEFT JOIN rollup_conversions c ON a.campaign_id = c.campaign_id
