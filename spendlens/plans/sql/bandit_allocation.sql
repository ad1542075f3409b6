WITH valued AS (
    SELECT s.*, coalesce(o.observations, 0) AS observations, coalesce(o.bandit_value, 1) AS bandit_value
    FROM campaign_settings s
    LEFT JOIN bandit_observations o USING (campaign_id)
), pooled AS (
    SELECT *, coalesce(sum(max_budget) OVER portfolio, 0) AS pool, sum(bandit_value) OVER portfolio AS total
    FROM valued
    WINDOW portfolio AS (PARTITION BY portfolio_id)
)
SELECT campaign_id, portfolio_id, observations, bandit_value,
    greatest(
        if(total > 0, least(pool * bandit_value / total, coalesce(max_budget, 10000)), NULL), coalesce(min_budget, 0)
    ) AS allocation
FROM pooled
