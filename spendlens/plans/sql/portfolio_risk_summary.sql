SELECT coalesce(d.platform, '(all)') AS platform,
    avg(roas_rolling_std) AS avg_volatility, max(roas_rolling_std) AS max_volatility,
    min(max_drawdown) AS worst_drawdown, avg(sharpe_ratio) AS avg_sharpe_ratio,
    avg(margin_efficiency) AS avg_margin_efficiency, avg(health_points) AS avg_health_points,
    avg(financial_health_score) AS avg_financial_health_score,
    list_avg(max_by(roas_rolling_std, place, 10)) - list_avg(min_by(roas_rolling_std, place, 10)) AS volatility_trend,
    list_avg(max_by(margin_efficiency, place, 10)) - list_avg(min_by(margin_efficiency, place, 10)) AS efficiency_trend
FROM (SELECT *, row_number() OVER (ORDER BY report_date, campaign_id, platform) AS place FROM health_days) d
GROUP BY ROLLUP (d.platform)
HAVING count(*) > 0
