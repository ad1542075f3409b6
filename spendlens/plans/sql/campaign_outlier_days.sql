SELECT campaign_id, platform, report_date, metric, metric_value,
    avg(metric_value) OVER campaign AS campaign_mean,
    stddev_samp(metric_value) OVER campaign AS campaign_std,
    (metric_value - campaign_mean) / campaign_std AS z_score
FROM campaign_days
UNPIVOT (metric_value FOR metric IN (spend, sales, roas))
WINDOW campaign AS (PARTITION BY campaign_id, metric)
QUALIFY campaign_std >= 1e-9 AND abs(z_score) > 3 + 1e-9
