WITH recent AS (
    SELECT * FROM campaign_days WHERE age <= 60
), series AS (
    SELECT portfolio_id, campaign_id, report_date, coalesce(avg(roas), 3) AS daily
    FROM (
        SELECT portfolio_id, campaign_id, unnest((SELECT list(DISTINCT report_date) FROM recent)) AS report_date
        FROM campaign_settings
        WHERE campaign_id IN (SELECT campaign_id FROM recent)
    )
    LEFT JOIN recent USING (campaign_id, report_date)
    GROUP BY ALL
)
SELECT portfolio_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
    coalesce(covar_samp(a.daily, b.daily), 0.01) AS covariance
FROM series a
JOIN series b USING (portfolio_id, report_date)
WHERE a.campaign_id <= b.campaign_id
GROUP BY ALL
