-- Spend against budget per campaign, with the running channel spend from the best ROAS down (ties share one total).
SELECT campaign_id, campaign_name, channel, budget_usd,
    CAST(round(total_spend, 0) AS DECIMAL(38,0)) AS actual_spend,
    CASE WHEN budget_usd = 0 THEN NULL ELSE
        CAST(sign(CAST(total_spend * 100 AS HUGEINT)) * ((2 * abs(CAST(total_spend * 100 AS HUGEINT)) * 1000 + CAST(budget_usd * 100 AS HUGEINT)) // (2 * CAST(budget_usd * 100 AS HUGEINT))) AS DOUBLE) / 10.0 END AS budget_utilization_pct,
    CAST(round(total_revenue, 0) AS DECIMAL(38,0)) AS revenue,
    roas, performance_tier,
    CAST(round(sum(total_spend) OVER (PARTITION BY channel ORDER BY roas DESC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(38,0)) AS cumulative_spend_by_channel
FROM master
