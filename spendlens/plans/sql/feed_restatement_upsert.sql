SELECT platform, entity_id AS campaign_id, report_date, record_id, impressions, clicks, spend, sales, orders,
    count(*) OVER campaign_day AS versions
FROM feed_rows
WHERE feed = 'campaigns' AND outcome = 'accepted'
WINDOW campaign_day AS (PARTITION BY platform, entity_id, report_date)
QUALIFY row_number() OVER (campaign_day ORDER BY fetched_at DESC, record_id DESC) = 1
