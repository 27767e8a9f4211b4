-- The five master rows with the smallest campaign_id.
SELECT * FROM master ORDER BY campaign_id LIMIT 5
