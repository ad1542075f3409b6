-- Rolling risk of each campaign-day.
SELECT *,
    if(spread >= 1e-9, spread, 0.1) AS roas_rolling_std,
    greatest(-5, least(5, (roas - 1 - 0.12 / 365) / roas_rolling_std)) AS sharpe_ratio,
    (roas - peak) / if(peak = 0, 1, peak) AS drawdown,
    min(drawdown) OVER (PARTITION BY campaign_id ORDER BY report_date, platform) AS max_drawdown
FROM (
    SELECT campaign_id, platform, report_date, roas,
        avg(roas) OVER (history ROWS 29 PRECEDING) AS roas_rolling_mean,
        coalesce(stddev_samp(roas) OVER (history ROWS 29 PRECEDING), stddev_samp(roas) OVER ()) AS spread,
        max(roas) OVER history AS peak
    FROM campaign_days
    WINDOW history AS (PARTITION BY campaign_id ORDER BY report_date, platform)
)
