-- Per non-NULL channel: campaigns, totals and mean rates to three places (half to even on doubles), pooled ROAS from the rounded totals.
SELECT channel, campaigns, total_spend, total_rev, avg_ctr, avg_cvr, avg_roas,
    round_even(total_rev / nullif(total_spend, 0) * 100.0, 0) / 100.0 AS roas
FROM (
    SELECT channel, count(*) AS campaigns,
        round_even(CAST(coalesce(sum(total_spend), 0) AS DOUBLE) * 1000.0, 0) / 1000.0 AS total_spend,
        round_even(CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) * 1000.0, 0) / 1000.0 AS total_rev,
        round_even(CAST(sum(CAST(round(ctr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(ctr), 0) * 10000.0) * 1000.0, 0) / 1000.0 AS avg_ctr,
        round_even(CAST(sum(CAST(round(cvr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(cvr), 0) * 10000.0) * 1000.0, 0) / 1000.0 AS avg_cvr,
        round_even(CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (nullif(count(roas), 0) * 100.0) * 1000.0, 0) / 1000.0 AS avg_roas
    FROM master
    WHERE channel IS NOT NULL
    GROUP BY channel
) t
