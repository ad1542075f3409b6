SELECT campaign_id, platform, report_date, payment_terms_days, carrying_cost_rate, accounts_receivable,
    inventory_investment, accounts_payable, net_working_capital, wc_carrying_cost,
    (sales - wc_carrying_cost) / if(spend = 0, 1, spend) AS wc_adjusted_roas
FROM margin_days
