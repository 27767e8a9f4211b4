-- Mean ROAS to two places (half to even on the double) per channel and observed campaign type, types as columns.
SELECT * FROM (
    PIVOT (
        SELECT channel, campaign_type,
            round_even(CAST(sum(CAST(round(roas * 100) AS HUGEINT)) AS DOUBLE) / (nullif(count(roas), 0) * 100.0) * 100.0, 0) / 100.0 AS cell
        FROM master
        WHERE channel IS NOT NULL AND campaign_type IS NOT NULL
        GROUP BY channel, campaign_type
    ) ON campaign_type USING first(cell) GROUP BY channel
)
