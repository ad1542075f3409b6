-- Margins and working capital of each campaign-day.
SELECT *,
    sales - platform_fees AS net_revenue,
    cost_of_goods_sold + fulfillment_fees + storage_fees + spend AS total_variable_costs,
    net_revenue - total_variable_costs AS contribution_margin,
    contribution_margin / if(sales = 0, 1, sales) AS contribution_margin_rate,
    contribution_margin / if(spend = 0, 1, spend) AS margin_roas,
    sales * payment_terms_days / 30 AS accounts_receivable,
    0.3 * spend * 45 / 30 AS inventory_investment,
    spend AS accounts_payable,
    accounts_receivable + inventory_investment - accounts_payable AS net_working_capital,
    net_working_capital * carrying_cost_rate / 365 * payment_terms_days AS wc_carrying_cost
FROM costed_days
