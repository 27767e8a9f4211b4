-- Every raw fact row by its first outcome; rows numbered among equal ones tell the re-sent.
SELECT o.source, o.outcome, count(f.outcome) AS rows,
    CAST(coalesce(sum(f.amount), 0) AS DECIMAL(28,2)) AS amount,
    CAST(coalesce(sum(f.counted), 0) AS DECIMAL(28,2)) AS counted,
    count(*) FILTER (f.nth > 1) AS resent_rows,
    CAST(coalesce(sum(f.counted) FILTER (f.nth > 1), 0) AS DECIMAL(28,2)) AS resent_counted
FROM (VALUES ('ads', 'rejected'), ('ads', 'unknown campaign'), ('ads', 'unfunded campaign'), ('ads', 'in master'),
    ('conversions', 'unknown campaign'), ('conversions', 'unfunded campaign'), ('conversions', 'no delivery'),
    ('conversions', 'in master')) o(source, outcome)
LEFT JOIN (
    SELECT *, CASE WHEN outcome = 'in master' THEN greatest(amount, 0) + 0 * amount ELSE 0 END AS counted
    FROM (
        SELECT 'ads' AS source, spend_usd AS amount, row_number() OVER (PARTITION BY campaign_id, ad_id, date, impressions, clicks, spend_usd, loaded_at) AS nth,
            CASE WHEN NOT coalesce(impressions > 0 AND spend_usd > 0
                    AND round_even(CAST(clicks AS DOUBLE) / nullif(impressions, 0) * 10000.0, 0) / 10000.0 <= 0.5, false) THEN 'rejected'
                WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'unknown campaign'
                WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE budget_usd > 0) THEN 'unfunded campaign'
                ELSE 'in master' END AS outcome
        FROM ad_performance
        UNION ALL
        SELECT 'conversions', revenue_usd, row_number() OVER (PARTITION BY campaign_id, date, conversions, revenue_usd, avg_order_value, loaded_at),
            CASE WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'unknown campaign'
                WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE budget_usd > 0) THEN 'unfunded campaign'
                WHEN campaign_id NOT IN (SELECT campaign_id FROM clean_ads) THEN 'no delivery'
                ELSE 'in master' END
        FROM conversions
    ) r
) f ON f.source = o.source AND f.outcome = o.outcome
GROUP BY o.source, o.outcome
