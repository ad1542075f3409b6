SELECT campaign_id, platform, report_date, impressions, clicks, spend, sales, orders, roas, acos
FROM campaign_days
WHERE age <= 60 AND platform = 'amazon'
