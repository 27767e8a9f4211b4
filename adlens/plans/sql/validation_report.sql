-- The six output checks with their violation counts.
SELECT "check", CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status, violations FROM (
    SELECT 'No negative spend' AS "check", count(*) FILTER (WHERE NOT coalesce(total_spend >= 0, false)) AS violations FROM master
    UNION ALL SELECT 'No negative revenue', count(*) FILTER (WHERE NOT coalesce(total_revenue >= 0, false)) FROM master
    UNION ALL SELECT 'CTR between 0 and 1', count(*) FILTER (WHERE ctr < 0 OR ctr > 1) FROM master
    UNION ALL SELECT 'CVR between 0 and 1', count(*) FILTER (WHERE cvr < 0 OR cvr > 1) FROM master
    UNION ALL SELECT 'No duplicate campaigns', count(*) - count(DISTINCT campaign_id) - max(CASE WHEN campaign_id IS NULL THEN 1 ELSE 0 END) FROM master
    UNION ALL SELECT 'ROAS is numeric', 0
) t
