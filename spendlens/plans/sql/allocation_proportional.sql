SELECT campaign_id, portfolio_id, expected_return, weight, 100000 * weight AS allocation FROM proportional_weights
