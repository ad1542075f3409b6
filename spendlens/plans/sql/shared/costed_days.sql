-- Campaign-days with the ledger figures of their product, else of their date, else the defaults.
SELECT c.*,
    CASE WHEN p.report_date IS NOT NULL THEN 'product' WHEN d.whole_date THEN 'date' ELSE 'default' END AS cost_source,
    coalesce(p.cost_of_goods_sold, d.cost_of_goods_sold, 0.4 * c.sales) AS cost_of_goods_sold,
    coalesce(p.platform_fees, d.platform_fees, 0.12 * c.sales) AS platform_fees,
    coalesce(p.fulfillment_fees, d.fulfillment_fees, 3.5 * c.orders) AS fulfillment_fees,
    coalesce(p.storage_fees, d.storage_fees, 2) AS storage_fees,
    coalesce(p.payment_terms_days, d.payment_terms_days, 30) AS payment_terms_days,
    coalesce(p.carrying_cost_rate, d.carrying_cost_rate, 0.15) AS carrying_cost_rate
FROM campaign_days c
LEFT JOIN campaign_settings s ON s.campaign_id = c.campaign_id
LEFT JOIN ledger_means p ON p.asin = s.asin AND p.report_date = c.report_date
LEFT JOIN ledger_means d ON d.whole_date AND d.report_date = c.report_date
