SELECT campaign_id, platform, report_date,
    (sum(exact_spend) OVER (history ROWS 6 PRECEDING))::DOUBLE AS spend_rolling_7d,
    (sum(exact_sales) OVER (history ROWS 6 PRECEDING))::DOUBLE AS sales_rolling_7d,
    sales_rolling_7d / if(spend_rolling_7d = 0, 1, spend_rolling_7d) AS roas_rolling_7d,
    spend_rolling_7d / if(sales_rolling_7d = 0, 1, sales_rolling_7d) AS acos_rolling_7d,
    (sum(exact_spend) OVER (history ROWS 13 PRECEDING))::DOUBLE AS spend_rolling_14d,
    (sum(exact_sales) OVER (history ROWS 13 PRECEDING))::DOUBLE AS sales_rolling_14d,
    sales_rolling_14d / if(spend_rolling_14d = 0, 1, spend_rolling_14d) AS roas_rolling_14d,
    spend_rolling_14d / if(sales_rolling_14d = 0, 1, sales_rolling_14d) AS acos_rolling_14d,
    (sum(exact_spend) OVER (history ROWS 29 PRECEDING))::DOUBLE AS spend_rolling_30d,
    (sum(exact_sales) OVER (history ROWS 29 PRECEDING))::DOUBLE AS sales_rolling_30d,
    sales_rolling_30d / if(spend_rolling_30d = 0, 1, spend_rolling_30d) AS roas_rolling_30d,
    spend_rolling_30d / if(sales_rolling_30d = 0, 1, sales_rolling_30d) AS acos_rolling_30d,
    (sum(exact_spend) OVER (history ROWS 89 PRECEDING))::DOUBLE AS spend_rolling_90d,
    (sum(exact_sales) OVER (history ROWS 89 PRECEDING))::DOUBLE AS sales_rolling_90d,
    sales_rolling_90d / if(spend_rolling_90d = 0, 1, spend_rolling_90d) AS roas_rolling_90d,
    spend_rolling_90d / if(sales_rolling_90d = 0, 1, sales_rolling_90d) AS acos_rolling_90d
FROM campaign_days
WINDOW history AS (PARTITION BY campaign_id ORDER BY report_date, platform)
