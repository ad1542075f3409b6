-- The features and the target of every touch.
SELECT touchpoint_id, touchpoint_position, journey_length,
    (touchpoint_position = 1)::INT AS is_first_touch,
    (touchpoint_position = journey_length)::INT AS is_last_touch,
    (is_first_touch + is_last_touch = 0)::INT AS is_middle_touch,
    if(platform = 'amazon', 1, 0) AS platform_amazon,
    if(platform = 'walmart', 1, 0) AS platform_walmart,
    if(touchpoint_type = 'click', 1, 0) AS touchpoint_click,
    if(touchpoint_type = 'view', 1, 0) AS touchpoint_view,
    if(touchpoint_type = 'impression', 1, 0) AS touchpoint_impression,
    time_decay_weight, position_weight,
    sum(time_decay_weight) OVER journey AS total_weighted_touches,
    max(days_to_conversion) OVER journey AS journey_duration_days,
    arg_min(own_value, touchpoint_position) OVER journey AS order_value,
    coalesce(spend, median(spend) OVER (), 100) AS campaign_spend,
    coalesce(sales, median(sales) OVER (), 5) AS campaign_sales,
    coalesce(roas, median(roas) OVER (), 3) AS campaign_roas,
    coalesce(ctr, median(ctr) OVER (), 5) AS campaign_ctr,
    coalesce(conversion_rate, median(conversion_rate) OVER (), 5) AS campaign_conversion_rate,
    campaign_spend * time_decay_weight AS spend_x_time_weight,
    campaign_roas * position_weight AS roas_x_position_weight,
    own_value * decay_share AS target_revenue
FROM credited_touches
LEFT JOIN (
    SELECT campaign_id, avg(COLUMNS('^(spend|sales|roas|ctr|conversion_rate)$')) FROM campaign_days GROUP BY campaign_id
) USING (campaign_id)
WINDOW journey AS (PARTITION BY customer_id)
