-- The mean-plus-trend forecast, one row per campaign, target and horizon.
SELECT campaign_id, target, horizon, last_date + horizon AS forecast_date,
    greatest(0, least(mean + (horizon - 1) * drift, if(target = 'roas', 10, NULL))) AS predicted
FROM (
    SELECT campaign_id, target, max(report_date) AS last_date, avg(observed) AS mean,
        (last(observed ORDER BY report_date, platform) - first(observed ORDER BY report_date, platform)) / count(*)
            AS drift,
        unnest(range(1, 31))::INT AS horizon
    FROM campaign_days
    UNPIVOT (observed FOR target IN (sales, roas))
    GROUP BY campaign_id, target
)
