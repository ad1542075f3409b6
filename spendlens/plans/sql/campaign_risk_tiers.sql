SELECT campaign_id,
    count(*) FILTER (roas_rolling_std < low_limit - 1e-9) AS low_risk_days,
    count(*) FILTER (roas_rolling_std >= low_limit - 1e-9 AND roas_rolling_std < high_limit - 1e-9) AS medium_risk_days,
    count(*) FILTER (roas_rolling_std >= high_limit - 1e-9) AS high_risk_days,
    avg(roas_rolling_std) AS avg_volatility, max(roas_rolling_std) AS max_volatility, low_limit, high_limit
FROM (
    SELECT *, quantile_cont(roas_rolling_std, 0.33) OVER () AS low_limit,
        quantile_cont(roas_rolling_std, 0.67) OVER () AS high_limit
    FROM risk_days
)
GROUP BY campaign_id, low_limit, high_limit
