SELECT campaign_id, platform, c.report_date, spend, sales, orders,
    cost_of_goods_sold, platform_fees, fulfillment_fees, carrying_cost_rate
FROM campaign_days c
LEFT JOIN ledger_means d ON d.whole_date AND d.report_date = c.report_date
