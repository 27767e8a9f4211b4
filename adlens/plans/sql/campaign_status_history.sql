-- The flags rebuilt from scratch at every month's turn, then merged into periods of equal state.
SELECT campaign_id, valid_from, lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY valid_from) AS valid_to,
    performance_tier, underperforming_flags
FROM (
    SELECT campaign_id, turn AS valid_from, performance_tier, underperforming_flags,
        lag(performance_tier) OVER w AS tier_before, lag(underperforming_flags) OVER w AS flags_before
    FROM (
        SELECT k.campaign_id, k.turn,
            CASE WHEN coalesce(roas, 0) <= 0.5 THEN 'Poor' WHEN coalesce(roas, 0) <= 1.5 THEN 'Below Average'
                WHEN coalesce(roas, 0) <= 3.0 THEN 'Good' ELSE 'Excellent' END AS performance_tier,
            CAST(coalesce(ctr < ctr_p25, false) AS INTEGER) + CAST(coalesce(cvr < cvr_p25, false) AS INTEGER)
                + CAST(coalesce(roas < 1.5, false) AS INTEGER) AS underperforming_flags
        FROM (
            SELECT *, round_even(quantile_cont(ctr, 0.25) OVER (PARTITION BY turn) * 1000000.0, 0) / 1000000.0 AS ctr_p25,
                round_even(quantile_cont(cvr, 0.25) OVER (PARTITION BY turn) * 1000000.0, 0) / 1000000.0 AS cvr_p25
            FROM (
                SELECT a.campaign_id, a.turn,
                    round_even(CAST(a.clicks AS DOUBLE) / a.impressions * 10000.0, 0) / 10000.0 AS ctr,
                    round_even(CAST(coalesce(v.conversions, 0) AS DOUBLE) / nullif(a.clicks, 0) * 10000.0, 0) / 10000.0 AS cvr,
                    round_even(CAST(coalesce(v.revenue, 0) AS DOUBLE) / CAST(a.spend AS DOUBLE) * 100.0, 0) / 100.0 AS roas
                FROM (
                    SELECT campaign_id, turn, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(spend_usd) AS spend
                    FROM clean_ads JOIN (
                        SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                            date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS turn
                        FROM (SELECT loaded_at FROM ad_performance UNION ALL SELECT loaded_at FROM conversions) l
                    ) turns ON loaded_at < turn GROUP BY campaign_id, turn
                ) a
                LEFT JOIN (
                    SELECT campaign_id, turn, sum(conversions) AS conversions, sum(revenue_usd) AS revenue
                    FROM clean_conversions JOIN (
                        SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                            date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS turn
                        FROM (SELECT loaded_at FROM ad_performance UNION ALL SELECT loaded_at FROM conversions) l
                    ) turns ON loaded_at < turn GROUP BY campaign_id, turn
                ) v ON v.campaign_id = a.campaign_id AND v.turn = a.turn
                WHERE a.campaign_id IN (SELECT campaign_id FROM clean_campaigns)
            ) totals
        ) k
    ) states
    WINDOW w AS (PARTITION BY campaign_id ORDER BY turn)
) changes
WHERE tier_before IS DISTINCT FROM performance_tier OR flags_before IS DISTINCT FROM underperforming_flags
