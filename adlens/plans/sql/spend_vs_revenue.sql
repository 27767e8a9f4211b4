-- Each campaign with a channel: spend, revenue, marker size, zone against the break-even and 1.5x lines, axis maximum.
SELECT campaign_id, channel, total_spend, total_revenue,
    40.0 * coalesce(roas, 1.0) AS marker_size,
    CASE WHEN total_spend IS NULL OR total_revenue IS NULL THEN NULL
         WHEN total_revenue < total_spend THEN 'below break-even'
         WHEN total_revenue < total_spend * 1.5 THEN 'below threshold'
         ELSE 'above threshold' END AS zone,
    (SELECT CAST(greatest(max(total_spend), max(total_revenue)) AS DOUBLE) FROM master WHERE channel IS NOT NULL) AS axis_max
FROM master
WHERE channel IS NOT NULL
