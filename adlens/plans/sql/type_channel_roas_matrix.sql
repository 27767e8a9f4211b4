-- Mean campaign ROAS per type for each standard channel and overall, rounded half away from zero.
SELECT campaign_type,
    CASE WHEN count(CASE WHEN channel = 'Email' THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN channel = 'Email' THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN channel = 'Email' THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN channel = 'Email' THEN roas END) * 100) // (2 * count(CASE WHEN channel = 'Email' THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS email_roas,
    CASE WHEN count(CASE WHEN channel = 'Paid Search' THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN channel = 'Paid Search' THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN channel = 'Paid Search' THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN channel = 'Paid Search' THEN roas END) * 100) // (2 * count(CASE WHEN channel = 'Paid Search' THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS paid_search_roas,
    CASE WHEN count(CASE WHEN channel = 'Social Media' THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN channel = 'Social Media' THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN channel = 'Social Media' THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN channel = 'Social Media' THEN roas END) * 100) // (2 * count(CASE WHEN channel = 'Social Media' THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS social_roas,
    CASE WHEN count(CASE WHEN channel = 'Display' THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN channel = 'Display' THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN channel = 'Display' THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN channel = 'Display' THEN roas END) * 100) // (2 * count(CASE WHEN channel = 'Display' THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS display_roas,
    CASE WHEN count(CASE WHEN channel = 'Referral' THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN channel = 'Referral' THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN channel = 'Referral' THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN channel = 'Referral' THEN roas END) * 100) // (2 * count(CASE WHEN channel = 'Referral' THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS referral_roas,
    CASE WHEN count(CASE WHEN true THEN roas END) = 0 THEN NULL ELSE CAST(sign(sum(CASE WHEN true THEN CAST(round(roas * 100) AS HUGEINT) END)) * ((2 * abs(sum(CASE WHEN true THEN CAST(round(roas * 100) AS HUGEINT) END)) * 100 + count(CASE WHEN true THEN roas END) * 100) // (2 * count(CASE WHEN true THEN roas END) * 100)) AS DOUBLE) / 100.0 END AS overall_avg_roas
FROM master
GROUP BY campaign_type
