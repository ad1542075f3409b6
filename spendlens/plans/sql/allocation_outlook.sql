SELECT portfolio_id, count(*) AS campaigns,
    sum(weight * expected_return) AS expected_roas,
    100000 * expected_roas AS expected_revenue,
    expected_revenue - 100000 AS expected_profit,
    stddev_pop(expected_return) AS expected_risk,
    if(expected_risk >= 1e-9, expected_roas / expected_risk, 0) AS sharpe_ratio,
    sum(weight * weight) AS concentration_index,
    1 - concentration_index AS diversification_score,
    floor(1 / concentration_index + 1e-9)::BIGINT AS effective_campaigns
FROM proportional_weights
GROUP BY portfolio_id
HAVING max(weight) > 0
