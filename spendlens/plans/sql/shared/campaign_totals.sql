SELECT campaign_id, sum(exact_spend)::DOUBLE AS spend, sum(exact_sales)::DOUBLE AS sales, sum(orders) AS orders
FROM campaign_days
GROUP BY campaign_id
