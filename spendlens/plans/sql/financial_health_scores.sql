SELECT campaign_id, platform, report_date,
    contribution_margin / if(total_variable_costs = 0, 1, total_variable_costs) AS cost_efficiency,
    roas AS advertising_efficiency,
    margin_efficiency,
    sales / if(total_platform_costs = 0, 1, total_platform_costs) AS platform_cost_efficiency,
    sales / if(net_working_capital = 0, 1, abs(net_working_capital)) AS wc_efficiency,
    health_points, financial_health_score
FROM health_days
