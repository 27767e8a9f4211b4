-- The ten best campaigns by ROAS with their quartile among all campaigns.
SELECT campaign_id, channel, campaign_type, region,
    CAST(round(total_spend, 0) AS DECIMAL(38,0)) AS spend,
    CAST(round(total_revenue, 0) AS DECIMAL(38,0)) AS revenue,
    roas,
    CAST(round(CAST(ctr AS DECIMAL(38,4)) * 100, 2) AS DOUBLE) AS ctr_pct,
    CAST(round(CAST(cvr AS DECIMAL(38,4)) * 100, 2) AS DOUBLE) AS cvr_pct,
    CAST(round(CAST(cpa AS DECIMAL(38,2)), 0) AS DECIMAL(38,0)) AS cpa,
    performance_tier,
    CAST(ntile(4) OVER (ORDER BY roas DESC NULLS LAST, campaign_id) AS INTEGER) AS roas_quartile
FROM master
ORDER BY roas DESC NULLS LAST, campaign_id
LIMIT 10
