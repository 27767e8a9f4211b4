-- Each ad's daily click-through rates against those of its campaign's other ads, row by row.
SELECT s.*, CASE WHEN t >= 1.96 THEN 'better' WHEN t <= -1.96 THEN 'worse' ELSE 'no difference' END AS verdict
FROM (
    SELECT a.campaign_id, a.ad_id, a.impressions, a.clicks, a.spend, a.mean_ctr, o.mean_ctr AS others_mean_ctr,
        CASE WHEN a.v > 1e-18 OR o.v > 1e-18
            THEN round_even((a.mean_ctr - o.mean_ctr) / sqrt(a.v / a.n + o.v / o.n) * 10000.0, 0) / 10000.0 + 0.0 END AS t
    FROM (
        SELECT campaign_id, ad_id, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
            CAST(sum(spend_usd) AS DECIMAL(28,2)) AS spend, avg(ctr) AS mean_ctr, var_samp(ctr) AS v, count(*) AS n
        FROM clean_ads WHERE campaign_id IN (SELECT campaign_id FROM campaigns WHERE budget_usd > 0)
        GROUP BY campaign_id, ad_id
    ) a
    JOIN (
        SELECT x.campaign_id, x.ad_id, avg(y.ctr) AS mean_ctr, CASE WHEN count(*) > 1 THEN var_samp(y.ctr) END AS v, count(*) AS n
        FROM (SELECT DISTINCT campaign_id, ad_id FROM clean_ads) x
        JOIN clean_ads y ON y.campaign_id = x.campaign_id AND y.ad_id <> x.ad_id
        GROUP BY x.campaign_id, x.ad_id
    ) o ON o.campaign_id = a.campaign_id AND o.ad_id = a.ad_id
) s
