SELECT record_id, platform, entity_id AS campaign_id, report_date, 'sponsored_products' AS campaign_type,
    impressions, clicks, spend, sales, orders,
    spend / nullif(clicks, 0) AS cpc,
    100 * clicks / nullif(impressions, 0) AS ctr,
    100 * orders / nullif(clicks, 0) AS conversion_rate,
    spend / nullif(sales, 0) AS acos,
    sales / nullif(spend, 0) AS roas
FROM feed_rows
WHERE feed = 'campaigns' AND outcome = 'accepted'
