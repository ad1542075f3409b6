SELECT record_id, platform, entity_id AS keyword_id,
    texts[if(amazon, 'campaignId', 'campaign_id')] AS campaign_id,
    texts[if(amazon, 'keywordText', 'keyword')] AS keyword,
    texts[if(amazon, 'matchType', 'match_type')] AS match_type,
    report_date, impressions, clicks, spend, sales, orders, numbers['bid'] AS bid
FROM feed_rows
WHERE feed = 'keywords' AND outcome = 'accepted'
