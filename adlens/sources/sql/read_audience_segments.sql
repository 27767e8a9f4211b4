-- The raw audience_segments rows as stored.
SELECT * FROM audience_segments
