SELECT campaign_id, platform, report_date, roas, roas_rolling_mean, roas_rolling_std, sharpe_ratio,
    roas_rolling_mean - 1.65 * roas_rolling_std AS roas_var_95, drawdown, max_drawdown,
    50 + 10 * greatest(-2, least(2, sharpe_ratio)) + 50 * greatest(-0.5, least(0, max_drawdown)) AS risk_score
FROM risk_days
