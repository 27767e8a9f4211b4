-- campaign_ids on two or more funded rows.
SELECT campaign_id, count(*) AS rows
FROM campaigns
WHERE budget_usd > 0
GROUP BY campaign_id
HAVING count(*) > 1
