-- Campaigns per tier with percent share rounded half to even on the double.
SELECT performance_tier, count(*) AS campaigns,
    round_even(100.0 * count(*) / sum(count(*)) OVER () * 10.0, 0) / 10.0 AS pct_share
FROM master GROUP BY performance_tier
