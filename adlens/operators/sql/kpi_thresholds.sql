-- Exact interpolated 25th percentiles of CTR and CVR, rounded to six places.
SELECT round_even(quantile_cont(ctr, 0.25) * 1000000.0, 0) / 1000000.0 AS ctr_p25,
    round_even(quantile_cont(cvr, 0.25) * 1000000.0, 0) / 1000000.0 AS cvr_p25
FROM compute_kpis
