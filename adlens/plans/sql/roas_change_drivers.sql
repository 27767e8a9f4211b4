-- Rate and mix effects per channel between each month and the last one before it with spend.
SELECT * FROM (
WITH cells AS (
    SELECT date_trunc('month', f.date)::DATE AS m, lower(trim(c.channel)) AS channel,
        sum(f.spend)::DOUBLE AS s, sum(f.revenue)::DOUBLE AS r
    FROM (
        SELECT campaign_id, date, spend_usd AS spend, 0 AS revenue FROM clean_ads
        UNION ALL SELECT campaign_id, date, 0, coalesce(revenue_usd, 0) FROM clean_conversions
    ) f JOIN clean_campaigns c ON c.campaign_id = f.campaign_id
    WHERE f.date IS NOT NULL GROUP BY 1, 2 HAVING sum(f.spend) > 0
), months AS (
    SELECT m, lag(m) OVER (ORDER BY m) AS m0, sum(r) / sum(s) AS p, lag(sum(r) / sum(s)) OVER (ORDER BY m) AS p0, sum(s) AS s
    FROM cells GROUP BY m
), channels AS (
    SELECT DISTINCT months.m, months.m0, months.p, months.p0, months.s, cells.channel
    FROM months JOIN cells ON cells.m IN (months.m, months.m0) WHERE months.m0 IS NOT NULL
), sides AS (
    SELECT k.m, k.channel, k.p AS q1, k.p0 AS q0, coalesce(b.s / k.s, 0) AS w1, b.r / b.s AS p1,
        coalesce(a.s / (SELECT s FROM months x WHERE x.m = k.m0), 0) AS w0, a.r / a.s AS p0
    FROM channels k
    LEFT JOIN cells b ON b.m = k.m AND b.channel IS NOT DISTINCT FROM k.channel
    LEFT JOIN cells a ON a.m = k.m0 AND a.channel IS NOT DISTINCT FROM k.channel
)
SELECT strftime(m, '%Y-%m') AS month, channel, w1 AS spend_share, p1 AS roas,
    (coalesce(p1, p0) - coalesce(p0, p1)) * (w0 + w1) / 2 AS rate_effect,
    (w1 - w0) * (coalesce(p0, p1) + coalesce(p1, p0) - q0 - q1) / 2 AS mix_effect
FROM sides
)
