SELECT campaign_id, spend, sales AS revenue,
    0.4 * revenue - spend AS contribution_margin,
    if(revenue > 0 AND contribution_margin > 1e-9, revenue / contribution_margin, 'Infinity'::DOUBLE) AS breakeven_roas,
    order_value * 4 * 0.35 * (1 / 1.12 + 0.3 / 1.12 ** 2 + 0.09 / 1.12 ** 3) AS lifetime_value,
    if(order_value > 0, 12 * spend / (order_value * 4 * 0.35), 'Infinity'::DOUBLE) AS payback_period_months,
    (30 * revenue + 45 * 0.3 * spend - 30 * spend) / 365 AS net_working_capital,
    0.15 * net_working_capital AS wc_carrying_cost,
    if(revenue > 0, 100 * wc_carrying_cost / revenue, 0) AS wc_impact_percentage,
    revenue - spend AS taxable_income,
    greatest(0, 0.25 * taxable_income) AS tax_liability,
    taxable_income - tax_liability AS after_tax_profit,
    0.25 * spend AS tax_shield_value,
    spend - tax_shield_value AS effective_ad_cost
FROM (SELECT *, sales / greatest(orders, 1) AS order_value FROM campaign_totals)
