-- Daily budget against cleaned ad spend, per day and cumulatively per campaign.
SELECT c.campaign_id, c.date, c.daily_budget,
    coalesce(s.spend, 0) AS spend,
    sum(c.daily_budget) OVER w AS cumulative_budget,
    sum(coalesce(s.spend, 0)) OVER w AS cumulative_spend
FROM campaign_calendar c
LEFT JOIN (SELECT campaign_id, date, sum(spend_usd) AS spend FROM clean_ads GROUP BY campaign_id, date) s
    ON c.campaign_id = s.campaign_id AND c.date = s.date
WINDOW w AS (PARTITION BY c.campaign_id ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
