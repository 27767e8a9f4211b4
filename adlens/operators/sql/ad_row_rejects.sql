-- Ad rows the cleaning drops, with the first rule each fails.
SELECT * FROM (
    SELECT *,
        CASE
            WHEN NOT coalesce(impressions > 0, false) THEN 'impressions'
            WHEN NOT coalesce(spend_usd > 0, false) THEN 'spend'
            WHEN NOT coalesce(round_even(CAST(clicks AS DOUBLE) / CAST(impressions AS DOUBLE) * 10000.0, 0) / 10000.0 <= 0.5, false) THEN 'ctr'
        END AS reason
    FROM ad_performance
) t
WHERE reason IS NOT NULL
