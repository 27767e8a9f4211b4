-- Per channel totals, pooled ROAS, mean rates and ranks by unrounded pooled ROAS and mean CTR.
SELECT channel, campaigns, total_spend, total_revenue, roas, avg_ctr_pct, avg_cvr_pct, avg_cpa,
    CAST(rank() OVER (ORDER BY rev_units / spend_units DESC NULLS LAST) AS INTEGER) AS roas_rank,
    CAST(rank() OVER (ORDER BY ctr_units / ctr_n DESC NULLS LAST) AS INTEGER) AS ctr_rank
FROM (
    SELECT channel, count(*) AS campaigns,
        CAST(round(sum(total_spend), 0) AS DECIMAL(38,0)) AS total_spend,
        CAST(round(sum(total_revenue), 0) AS DECIMAL(38,0)) AS total_revenue,
        CASE WHEN sum(total_spend) = 0 THEN NULL ELSE
            CAST(sign(CAST(sum(total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(total_revenue) * 100 AS HUGEINT)) * 100 + CAST(sum(total_spend) * 100 AS HUGEINT)) // (2 * CAST(sum(total_spend) * 100 AS HUGEINT))) AS DOUBLE) / 100.0 END AS roas,
        CASE WHEN count(ctr) = 0 THEN NULL ELSE
            CAST(sign(sum(CAST(round(ctr * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(ctr * 10000) AS HUGEINT))) * 100 + count(ctr) * 100) // (2 * count(ctr) * 100)) AS DOUBLE) / 100.0 END AS avg_ctr_pct,
        CASE WHEN count(cvr) = 0 THEN NULL ELSE
            CAST(sign(sum(CAST(round(cvr * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cvr * 10000) AS HUGEINT))) * 100 + count(cvr) * 100) // (2 * count(cvr) * 100)) AS DOUBLE) / 100.0 END AS avg_cvr_pct,
        CASE WHEN count(cpa) = 0 THEN NULL ELSE
            CAST(sign(sum(CAST(round(cpa * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cpa * 100) AS HUGEINT))) + count(cpa) * 100) // (2 * count(cpa) * 100)) AS DECIMAL(38,0)) END AS avg_cpa,
        CAST(sum(total_revenue) * 100 AS DOUBLE) AS rev_units,
        CAST(nullif(sum(total_spend), 0) * 100 AS DOUBLE) AS spend_units,
        CAST(sum(CAST(round(ctr * 10000) AS HUGEINT)) AS DOUBLE) AS ctr_units,
        CAST(nullif(count(ctr), 0) AS DOUBLE) AS ctr_n
    FROM master
    GROUP BY channel
) t
