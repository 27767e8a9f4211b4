-- The raw campaigns rows as stored.
SELECT * FROM campaigns
