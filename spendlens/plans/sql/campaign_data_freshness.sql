SELECT campaign_id, platform, max(report_date) AS last_data_date,
    (max(last_data_date) OVER () - last_data_date)::INT AS days_old,
    CASE
        WHEN days_old IS NULL THEN 'Unknown'
        WHEN days_old = 0 THEN 'Current'
        WHEN days_old = 1 THEN 'Recent'
        WHEN days_old <= 7 THEN 'Weekly'
        ELSE 'Stale'
    END AS freshness
FROM campaign_reports
WHERE campaign_id IS NOT NULL AND platform IS NOT NULL
GROUP BY campaign_id, platform
