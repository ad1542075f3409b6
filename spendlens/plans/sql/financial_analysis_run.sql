SELECT campaign_id, platform, report_date, spend, sales, orders, cost_of_goods_sold, platform_fees,
    basic_roas, true_roas, contribution_roas, clv_roas, wc_adjusted_roas, tax_adjusted_roas, composite_roi_score,
    composite_roi_score / 1.1 AS risk_adjusted_roi
FROM return_days
