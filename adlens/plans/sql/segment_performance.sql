-- Per audience segment: campaigns reached, audience, spend and revenue of those campaigns, ROAS and underperformers.
SELECT segment, campaigns, audience_size, targeted_spend, campaign_spend, campaign_revenue,
    round_even(CAST(campaign_revenue AS DOUBLE) / CAST(nullif(campaign_spend, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS pooled_roas,
    round_even(mean_roas * 100.0, 0) / 100.0 AS avg_roas,
    underperformers,
    round_even(100.0 * underperformers / campaigns * 10.0, 0) / 10.0 AS underperformer_pct
FROM (
    SELECT t.segment, count(*) AS campaigns, sum(t.audience_size) AS audience_size,
        CAST(coalesce(sum(t.targeted_spend), 0) AS DECIMAL(38,2)) AS targeted_spend,
        CAST(coalesce(sum(m.total_spend), 0) AS DECIMAL(38,2)) AS campaign_spend,
        CAST(coalesce(sum(m.total_revenue), 0) AS DECIMAL(38,2)) AS campaign_revenue,
        avg(m.roas) AS mean_roas,
        count(*) FILTER (WHERE m.underperforming_flags >= 2) AS underperformers
    FROM (SELECT campaign_id, segment, sum(audience_size) AS audience_size, sum(targeted_spend) AS targeted_spend
          FROM (SELECT DISTINCT * FROM audience_segments) s GROUP BY campaign_id, segment) t
    JOIN master m ON t.campaign_id = m.campaign_id
    GROUP BY t.segment
) s
