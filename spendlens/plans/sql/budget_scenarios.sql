SELECT portfolio_id, scenario, 100000 * multiple AS budget, 100000 * roas * multiple ** 0.8 AS expected_revenue,
    expected_revenue - budget AS expected_profit, risk * sqrt(multiple) AS expected_risk
FROM (
    SELECT portfolio_id, sum(weight * expected_return) AS roas, stddev_pop(expected_return) AS risk,
        unnest(['Conservative', 'Current', 'Aggressive', 'Expansion']) AS scenario,
        unnest([0.8, 1, 1.2, 1.5])::DOUBLE AS multiple
    FROM proportional_weights
    GROUP BY portfolio_id
)
