-- The eight KPIs: double quotient, multiplication after division, half-to-even rounding of the scaled double.
SELECT *,
    round_even(CAST(total_clicks AS DOUBLE) / CAST(nullif(total_impressions, 0) AS DOUBLE) * 10000.0, 0) / 10000.0 AS ctr,
    round_even(CAST(total_conversions AS DOUBLE) / CAST(nullif(total_clicks, 0) AS DOUBLE) * 10000.0, 0) / 10000.0 AS cvr,
    round_even(CAST(total_spend AS DOUBLE) / CAST(nullif(total_clicks, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS cpc,
    round_even(CAST(total_spend AS DOUBLE) / CAST(nullif(total_conversions, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS cpa,
    round_even(CAST(total_revenue AS DOUBLE) / CAST(nullif(total_spend, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS roas,
    round_even(CAST(total_revenue - total_spend AS DOUBLE) / CAST(nullif(total_spend, 0) AS DOUBLE) * 100.0 * 10.0, 0) / 10.0 AS roi_pct,
    round_even(CAST(total_spend AS DOUBLE) / CAST(nullif(total_impressions, 0) AS DOUBLE) * 1000.0 * 100.0, 0) / 100.0 AS cpm,
    round_even(CAST(total_revenue AS DOUBLE) / CAST(nullif(total_clicks, 0) AS DOUBLE) * 100.0, 0) / 100.0 AS revenue_per_click
FROM attach_totals
