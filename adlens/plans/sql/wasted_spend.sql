-- Spend of campaigns with ROAS below 1; 0 when none.
SELECT CAST(coalesce(sum(CASE WHEN roas < 1 THEN total_spend END), 0) AS DECIMAL(38,2)) AS wasted_spend FROM master
