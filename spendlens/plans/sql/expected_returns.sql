SELECT campaign_id, count(*) AS campaign_days, sum(exact_spend)::DOUBLE AS spend, sum(exact_sales)::DOUBLE AS sales,
    avg(margin_roas) AS avg_margin_roas, avg(sharpe_ratio) AS avg_sharpe_ratio,
    avg_margin_roas * (1 + 0.1 * avg_sharpe_ratio) AS expected_return
FROM health_days
WHERE age <= 30
GROUP BY campaign_id
