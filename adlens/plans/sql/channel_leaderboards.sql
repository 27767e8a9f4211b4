-- Channels ranked on mean CTR, mean CVR and pooled ROAS (descending, NULLs last, ties by channel) with their labels.
SELECT metric, CAST(row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST, channel) AS INTEGER) AS position,
    channel, value,
    CASE WHEN value IS NULL THEN NULL
         WHEN metric = 'roas' THEN format('{:.2f}', value) || 'x'
         ELSE format('{:.2f}', value * 100.0) || '%' END AS label
FROM (
    SELECT 'avg_ctr' AS metric, channel, avg_ctr AS value FROM (
        SELECT channel,
            round_even(CAST(sum(CAST(round(ctr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(ctr), 0) * 10000.0) * 1000.0, 0) / 1000.0 AS avg_ctr
        FROM master WHERE channel IS NOT NULL GROUP BY channel) a
    UNION ALL
    SELECT 'avg_cvr', channel, avg_cvr FROM (
        SELECT channel,
            round_even(CAST(sum(CAST(round(cvr * 10000) AS HUGEINT)) AS DOUBLE) / (nullif(count(cvr), 0) * 10000.0) * 1000.0, 0) / 1000.0 AS avg_cvr
        FROM master WHERE channel IS NOT NULL GROUP BY channel) b
    UNION ALL
    SELECT 'roas', channel, round_even(total_rev / nullif(total_spend, 0) * 100.0, 0) / 100.0 FROM (
        SELECT channel,
            round_even(CAST(coalesce(sum(total_spend), 0) AS DOUBLE) * 1000.0, 0) / 1000.0 AS total_spend,
            round_even(CAST(coalesce(sum(total_revenue), 0) AS DOUBLE) * 1000.0, 0) / 1000.0 AS total_rev
        FROM master WHERE channel IS NOT NULL GROUP BY channel) c
) u
