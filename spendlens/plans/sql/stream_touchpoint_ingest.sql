SELECT touch_timestamp::DATE AS touch_date, coalesce(t.campaign_id, '(none)') AS campaign_id, count(*) AS touches,
    count(*) FILTER (touchpoint_type = 'click') AS click_touches,
    count(*) FILTER (t.conversion_value > 0) AS conversions,
    coalesce(sum(t.conversion_value), 0)::DOUBLE AS conversion_value,
    count(*) FILTER (received_at > touch_timestamp + INTERVAL 24 HOURS) AS late_touches
FROM (SELECT DISTINCT * FROM touchpoints) t
GROUP BY 1, 2
