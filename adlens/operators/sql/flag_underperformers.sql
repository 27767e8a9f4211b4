-- Flags against the global thresholds, their count, and the ROAS tier.
SELECT k.*,
    coalesce(k.ctr < t.ctr_p25, false) AS flag_low_ctr,
    coalesce(k.cvr < t.cvr_p25, false) AS flag_low_cvr,
    coalesce(k.roas < 1.5, false) AS flag_low_roas,
    CAST(CAST(coalesce(k.ctr < t.ctr_p25, false) AS INTEGER) + CAST(coalesce(k.cvr < t.cvr_p25, false) AS INTEGER)
        + CAST(coalesce(k.roas < 1.5, false) AS INTEGER) AS INTEGER) AS underperforming_flags,
    CASE WHEN coalesce(k.roas, 0) <= 0.5 THEN 'Poor'
         WHEN coalesce(k.roas, 0) <= 1.5 THEN 'Below Average'
         WHEN coalesce(k.roas, 0) <= 3.0 THEN 'Good'
         ELSE 'Excellent' END AS performance_tier
FROM compute_kpis k CROSS JOIN kpi_thresholds t
