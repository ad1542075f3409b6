SELECT campaign_id, platform, report_date, reports, impressions, clicks, spend, sales, orders, roas, acos,
    last_load_date
FROM campaign_days
