SELECT customer_id, campaign AS campaign_id, count(*) AS touches, sum(t.position_weight) AS position_weight,
    sum(t.position_weight * journey_value) AS position_credit, sum(equal_share * journey_value) AS equal_credit
FROM credited_touches t
GROUP BY customer_id, campaign
