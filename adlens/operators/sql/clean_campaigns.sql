-- Funded campaigns with their duration in days (end exclusive).
SELECT *, CAST(datediff('day', start_date, end_date) AS INTEGER) AS duration_days
FROM campaigns
WHERE budget_usd > 0
