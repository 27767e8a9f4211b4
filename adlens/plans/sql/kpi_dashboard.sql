-- The eight labelled headline metrics.
SELECT 'Total Campaigns' AS metric, CAST(count(*) AS VARCHAR) AS value FROM master
UNION ALL SELECT 'Total Spend ($)', '$' || format('{:,.0f}', CAST(coalesce(sum(total_spend), 0) AS DOUBLE)) FROM master
UNION ALL SELECT 'Total Revenue ($)', '$' || format('{:,.0f}', CAST(coalesce(sum(total_revenue), 0) AS DOUBLE)) FROM master
UNION ALL SELECT 'Overall ROAS', format('{:.2f}', CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(total_spend), 0) AS DOUBLE), 0)) || 'x' FROM master
UNION ALL SELECT 'Avg CTR', format('{:.2f}', CAST(sum(CAST(round(ctr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(ctr), 0) * 10000.0) * 100.0) || '%' FROM master
UNION ALL SELECT 'Avg CVR', format('{:.2f}', CAST(sum(CAST(round(cvr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(cvr), 0) * 10000.0) * 100.0) || '%' FROM master
UNION ALL SELECT 'Avg CPA ($)', '$' || format('{:.0f}', CAST(sum(CAST(round(cpa * 100) AS HUGEINT)) AS DOUBLE) / (nullif(count(cpa), 0) * 100.0)) FROM master
UNION ALL SELECT 'Underperforming', CAST(count(*) FILTER (WHERE underperforming_flags >= 2) AS VARCHAR) || ' campaigns' FROM master
