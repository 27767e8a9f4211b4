-- Per non-NULL campaign type: mean ROAS, CVR and CPA and total revenue to three places, and whether mean ROAS is below 1.5.
SELECT campaign_type, avg_roas, avg_cvr, avg_cpa, total_rev, coalesce(avg_roas < 1.5, false) AS below_min_roas
FROM (
    SELECT campaign_type,
        round_even(CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (nullif(count(roas), 0) * 100.0) * 1000.0, 0) / 1000.0 AS avg_roas,
        round_even(CAST(sum(CAST(round(cvr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(cvr), 0) * 10000.0) * 1000.0, 0) / 1000.0 AS avg_cvr,
        round_even(CAST(sum(CAST(round(cpa * 100) AS HUGEINT)) AS DOUBLE) / (nullif(count(cpa), 0) * 100.0) * 1000.0, 0) / 1000.0 AS avg_cpa,
        round_even(CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) * 1000.0, 0) / 1000.0 AS total_rev
    FROM master
    WHERE campaign_type IS NOT NULL
    GROUP BY campaign_type
) t
