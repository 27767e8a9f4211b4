-- One row per funded campaign and day in [start_date, end_date) with an even daily budget.
SELECT campaign_id, CAST(d AS DATE) AS date, CAST(budget_usd AS DOUBLE) / duration_days AS daily_budget
FROM (
    SELECT campaign_id, budget_usd, duration_days,
        unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
    FROM clean_campaigns
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date
) t
