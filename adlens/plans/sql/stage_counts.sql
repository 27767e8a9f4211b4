-- Row and column counts of the raw sources, the cleaned frames and the master.
SELECT 'campaigns' AS stage, count(*) AS rows, 8 AS columns FROM campaigns
UNION ALL SELECT 'ad_performance', count(*), 7 FROM ad_performance
UNION ALL SELECT 'conversions', count(*), 6 FROM conversions
UNION ALL SELECT 'audience_segments', count(*), 4 FROM audience_segments
UNION ALL SELECT 'clean_campaigns', count(*), 9 FROM clean_campaigns
UNION ALL SELECT 'clean_ads', count(*), 8 FROM clean_ads
UNION ALL SELECT 'clean_conversions', count(*), 6 FROM clean_conversions
UNION ALL SELECT 'campaign_master', count(*), 30 FROM master
