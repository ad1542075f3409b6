-- Each active campaign's share of its portfolio, in proportion to expected return, bounded and rescaled.
SELECT *, if(sum(bounded) OVER portfolio > 0, bounded / sum(bounded) OVER portfolio, bounded) AS weight
FROM (
    SELECT campaign_id, portfolio_id, expected_return, current_spend,
        if(
            sum(expected_return) OVER portfolio > 0,
            expected_return / sum(expected_return) OVER portfolio,
            1 / count(*) OVER portfolio
        ) AS unbounded,
        greatest(least(unbounded, coalesce(max_allocation, 1)), coalesce(min_allocation, 0)) AS bounded
    FROM (
        SELECT campaign_id, 1.1 * avg(roas) AS expected_return,
            sum(if(age <= 7, exact_spend, 0))::DOUBLE AS current_spend
        FROM campaign_days
        WHERE age <= 30
        GROUP BY campaign_id
    )
    JOIN campaign_settings USING (campaign_id)
    WINDOW portfolio AS (PARTITION BY portfolio_id)
)
WINDOW portfolio AS (PARTITION BY portfolio_id)
