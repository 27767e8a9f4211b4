-- Per source and arrival-lag bucket: rows as stored, their money and the bucket's share of the source's rows.
SELECT source, lag, rows, amount,
    round_even(100.0 * rows / sum(rows) OVER (PARTITION BY source) * 100.0, 0) / 100.0 AS pct_rows
FROM (
    SELECT source, lag, count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount
    FROM (
        SELECT 'ad_performance' AS source, date, CAST(loaded_at AS DATE) AS arrived, spend_usd AS amount FROM ad_performance
        UNION ALL
        SELECT 'conversions', date, CAST(loaded_at AS DATE), revenue_usd FROM conversions
    ) f,
    LATERAL (SELECT CASE
        WHEN date IS NULL THEN 'no date'
        WHEN datediff('day', date, arrived) < 0 THEN 'before date'
        WHEN datediff('day', date, arrived) <= 1 THEN '0-1 days'
        WHEN datediff('day', date, arrived) <= 7 THEN '2-7 days'
        WHEN datediff('day', date, arrived) <= 30 THEN '8-30 days'
        WHEN datediff('day', date, arrived) <= 90 THEN '31-90 days'
        ELSE 'over 90 days' END AS lag) b
    GROUP BY source, lag
) t
