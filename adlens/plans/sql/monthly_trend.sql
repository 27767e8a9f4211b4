-- Per start month: campaigns, totals, pooled ROAS, mean CTR and change from the previous month present.
SELECT month, campaigns_started, total_spend, total_revenue, monthly_roas, avg_ctr_pct,
    CAST(round(rev - lag(rev) OVER (ORDER BY month NULLS LAST), 0) AS DECIMAL(38,0)) AS mom_revenue_delta,
    CASE WHEN lag(rev) OVER (ORDER BY month NULLS LAST) = 0 THEN NULL ELSE
        CAST(sign(CAST((rev - lag(rev) OVER (ORDER BY month NULLS LAST)) * 100 AS HUGEINT))
            * ((2 * abs(CAST((rev - lag(rev) OVER (ORDER BY month NULLS LAST)) * 100 AS HUGEINT)) * 1000 + CAST(lag(rev) OVER (ORDER BY month NULLS LAST) * 100 AS HUGEINT))
               // (2 * CAST(lag(rev) OVER (ORDER BY month NULLS LAST) * 100 AS HUGEINT))) AS DOUBLE) / 10.0 END AS mom_change_pct
FROM (
    SELECT strftime(start_date, '%Y-%m') AS month, count(*) AS campaigns_started,
        CAST(round(sum(total_spend), 0) AS DECIMAL(38,0)) AS total_spend,
        CAST(round(sum(total_revenue), 0) AS DECIMAL(38,0)) AS total_revenue,
        CASE WHEN sum(total_spend) = 0 THEN NULL ELSE
            CAST(sign(CAST(sum(total_revenue) * 100 AS HUGEINT)) * ((2 * abs(CAST(sum(total_revenue) * 100 AS HUGEINT)) * 100 + CAST(sum(total_spend) * 100 AS HUGEINT)) // (2 * CAST(sum(total_spend) * 100 AS HUGEINT))) AS DOUBLE) / 100.0 END AS monthly_roas,
        CASE WHEN count(ctr) = 0 THEN NULL ELSE
            CAST(sign(sum(CAST(round(ctr * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(ctr * 10000) AS HUGEINT))) * 100 + count(ctr) * 100) // (2 * count(ctr) * 100)) AS DOUBLE) / 100.0 END AS avg_ctr_pct,
        sum(total_revenue) AS rev
    FROM master
    GROUP BY strftime(start_date, '%Y-%m')
) t
