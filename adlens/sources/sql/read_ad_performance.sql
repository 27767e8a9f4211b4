-- The raw ad_performance rows as stored.
SELECT * FROM ad_performance
