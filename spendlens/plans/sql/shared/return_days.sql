-- The return measures of each campaign-day; 0 unless spend is positive.
SELECT *,
    sales - platform_fees - cost_of_goods_sold - 0.08 * sales AS net,
    sales / greatest(orders, 1) AS order_value,
    order_value * 4 * 0.35 * (1 / 1.12 + 0.3 / 1.12 ** 2 + 0.09 / 1.12 ** 3) AS lifetime_value,
    if(spend > 0, sales / spend, 0) AS basic_roas,
    if(spend > 0, net / spend, 0) AS true_roas,
    if(spend > 0, (net - spend) / spend, 0) AS contribution_roas,
    if(spend > 0, lifetime_value / spend, 0) AS clv_roas,
    if(spend > 0, (sales - 0.15 * (30 * sales - 16.5 * spend) / 365) / spend, 0) AS wc_adjusted_roas,
    if(spend > 0, (sales - greatest(0, 0.25 * (sales - spend))) / spend, 0) AS tax_adjusted_roas,
    0.3 * true_roas + 0.25 * contribution_roas + 0.2 * clv_roas + 0.15 * wc_adjusted_roas + 0.1 * tax_adjusted_roas
        AS composite_roi_score
FROM costed_days
