-- The raw conversions rows as stored.
SELECT * FROM conversions
