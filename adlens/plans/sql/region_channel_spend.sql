-- Per region and channel: totals, mean ROAS and the channel's share of its region's spend.
SELECT region, channel, campaigns, total_spend, total_revenue, avg_roas,
    CASE WHEN sum(spend) OVER (PARTITION BY region) = 0 THEN NULL ELSE
        CAST(sign(CAST(spend * 100 AS HUGEINT)) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) * 1000 + CAST(sum(spend) OVER (PARTITION BY region) * 100 AS HUGEINT))
            // (2 * CAST(sum(spend) OVER (PARTITION BY region) * 100 AS HUGEINT))) AS DOUBLE) / 10.0 END AS pct_of_region_spend
FROM (
    SELECT region, channel, count(*) AS campaigns,
        CAST(round(sum(total_spend), 0) AS DECIMAL(38,0)) AS total_spend,
        CAST(round(sum(total_revenue), 0) AS DECIMAL(38,0)) AS total_revenue,
        CASE WHEN count(roas) = 0 THEN NULL ELSE
            CAST(sign(sum(CAST(round(roas * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(roas * 100) AS HUGEINT))) * 100 + count(roas) * 100) // (2 * count(roas) * 100)) AS DOUBLE) / 100.0 END AS avg_roas,
        sum(total_spend) AS spend
    FROM master
    GROUP BY region, channel
) t
