SELECT campaign_id, platform, report_date, impressions, clicks, spend, sales, orders,
    cpc, ctr, conversion_rate, acos, roas
FROM campaign_days
