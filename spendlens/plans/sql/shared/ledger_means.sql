-- Mean ledger figures per product and date, and per date alone.
SELECT asin, report_date, grouping(asin) = 1 AS whole_date,
    avg(coalesce(cost_of_goods_sold, 0)) AS cost_of_goods_sold,
    avg(coalesce(platform_fees, 0)) AS platform_fees,
    avg(coalesce(fulfillment_fees, 0)) AS fulfillment_fees,
    avg(coalesce(storage_fees, 0)) AS storage_fees,
    avg(coalesce(payment_terms_days, 0)) AS payment_terms_days,
    avg(coalesce(carrying_cost_rate, 0)) AS carrying_cost_rate
FROM (SELECT DISTINCT * FROM product_costs)
GROUP BY GROUPING SETS ((asin, report_date), (report_date))
