-- Every conversion row; negative revenue clipped to 0, missing order values filled with 0.
SELECT campaign_id, date, conversions,
    CASE WHEN revenue_usd < 0 THEN CAST(0 AS DECIMAL(18,2)) ELSE revenue_usd END AS revenue_usd,
    coalesce(avg_order_value, CAST(0 AS DECIMAL(18,2))) AS avg_order_value,
    loaded_at
FROM conversions
