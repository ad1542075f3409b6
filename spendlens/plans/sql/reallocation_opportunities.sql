WITH changes AS (
    SELECT campaign_id, portfolio_id, 100000 * weight AS allocation, current_spend,
        allocation - current_spend AS budget_change,
        if(current_spend > 0, 100 * budget_change / current_spend, 0) AS change_percentage,
        0.001 * abs(budget_change) AS transaction_cost,
        abs(budget_change) > 0.1 * current_spend AS opportunity
    FROM proportional_weights
)
SELECT *, if(opportunity AND row_number() OVER largest <= 3, row_number() OVER largest, NULL)::INT AS top_rank
FROM changes
WINDOW largest AS (PARTITION BY portfolio_id, opportunity ORDER BY round(abs(budget_change), 2) DESC, campaign_id)
