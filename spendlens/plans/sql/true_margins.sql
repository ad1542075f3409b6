SELECT campaign_id, platform, report_date, cost_source, cost_of_goods_sold, platform_fees, fulfillment_fees,
    storage_fees, net_revenue, total_variable_costs, contribution_margin, contribution_margin_rate, margin_roas,
    roas AS basic_roas
FROM margin_days
