-- Each report of a campaign-day, once.
SELECT DISTINCT * FROM campaign_reports
WHERE campaign_id IS NOT NULL AND platform IS NOT NULL AND report_date IS NOT NULL
