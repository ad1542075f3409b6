SELECT touchpoint_id, customer_id, campaign_id, journey_credit, quantile_cont(journey_credit, 0.25) OVER () AS threshold
FROM credited_touches
QUALIFY journey_credit < threshold - 1e-9
