-- Campaigns per flag count.
SELECT underperforming_flags, count(*) AS campaigns FROM master GROUP BY underperforming_flags
