SELECT campaign AS campaign_id, count(*) AS touches, count(DISTINCT customer_id) AS journeys,
    sum(journey_value * decay_share) AS time_decay_revenue,
    sum(journey_value * position_weight) AS position_revenue,
    sum(journey_value * equal_share) AS equal_split_revenue,
    sum(journey_value * type_share) AS type_weight_revenue,
    sum(journey_credit) AS ensemble_revenue
FROM credited_touches
GROUP BY campaign
