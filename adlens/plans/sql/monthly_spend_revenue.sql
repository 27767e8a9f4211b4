-- Per start month: exact spend and revenue, campaigns and pooled ROAS.
SELECT month_str, spend, revenue, campaigns,
    round_even(CAST(revenue AS DOUBLE) / CAST(nullif(spend, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS roas
FROM (
    SELECT strftime(start_date, '%Y-%m') AS month_str,
        CAST(coalesce(sum(total_spend), 0) AS DECIMAL(38,2)) AS spend,
        CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,2)) AS revenue,
        count(*) AS campaigns
    FROM master WHERE start_date IS NOT NULL
    GROUP BY strftime(start_date, '%Y-%m')
) t
