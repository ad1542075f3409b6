SELECT touchpoint_id, customer_id, campaign_id, touchpoint_position, journey_length, days_to_conversion,
    decay_share, position_weight, equal_share, type_share, ensemble_share, attributed_revenue, journey_credit
FROM credited_touches
