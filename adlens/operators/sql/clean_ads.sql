-- Delivered ad rows with their rounded daily CTR (half to even on the double), spikes above 0.5 dropped.
SELECT * FROM (
    SELECT *, round_even(CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 10000.0, 0) / 10000.0 AS ctr
    FROM ad_performance
    WHERE impressions > 0 AND spend_usd > 0
) t
WHERE ctr <= 0.5
