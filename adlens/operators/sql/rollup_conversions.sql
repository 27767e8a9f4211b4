-- One sales summary per campaign of the cleaned conversion rows.
SELECT campaign_id,
    coalesce(sum(conversions), 0) AS total_conversions,
    coalesce(sum(revenue_usd), 0) AS total_revenue,
    CAST(sum(avg_order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM clean_conversions
GROUP BY campaign_id
