-- Quantiles of daily ad click-through rates per channel over each month and the two before it.
SELECT * FROM (
WITH ads AS (
    SELECT lower(trim(c.channel)) AS channel, date_trunc('month', a.date)::DATE AS m, a.ctr
    FROM clean_ads a JOIN clean_campaigns c ON c.campaign_id = a.campaign_id WHERE a.date IS NOT NULL
), cells AS (SELECT DISTINCT channel, m FROM ads)
SELECT strftime(k.m, '%Y-%m') AS month, k.channel, count(*) AS ad_rows,
    quantile_disc(ctr, 0.1) AS ctr_p10, quantile_disc(ctr, 0.25) AS ctr_p25, quantile_disc(ctr, 0.5) AS ctr_p50,
    quantile_disc(ctr, 0.75) AS ctr_p75, quantile_disc(ctr, 0.9) AS ctr_p90
FROM cells k JOIN ads ON ads.channel IS NOT DISTINCT FROM k.channel AND ads.m BETWEEN k.m - INTERVAL 2 MONTH AND k.m
GROUP BY k.m, k.channel
)
