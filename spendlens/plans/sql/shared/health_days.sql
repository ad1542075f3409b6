-- Margins, fees and risk of each campaign-day, combined into its health score.
SELECT m.*, f.total_platform_costs, r.roas_rolling_std, r.sharpe_ratio, r.max_drawdown,
    m.contribution_margin_rate * m.roas AS margin_efficiency,
    30 * least(1, greatest(0, m.margin_roas / 3 / 2))
        + 25 * least(1, greatest(0, m.contribution_margin_rate / 0.3 / 2))
        + 25 * least(1, greatest(0, r.sharpe_ratio / 2))
        + 20 * least(1, greatest(0, margin_efficiency / 2)) AS health_points,
    least(100, 100 * health_points) AS financial_health_score
FROM margin_days m
JOIN fee_days f USING (campaign_id, platform, report_date)
JOIN risk_days r USING (campaign_id, platform, report_date)
