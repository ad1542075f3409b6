WITH anchored AS (
    SELECT touchpoint_id, customer_id, journey_value,
        coalesce(max(conversion_timestamp) OVER journey, max(touch_timestamp) OVER journey) AS anchor,
        abs(floor((epoch_us(anchor) - epoch_us(touch_timestamp)) / 86400e6))::BIGINT AS distance,
        if(distance <= 30, exp(-0.1::DOUBLE * distance), 0) AS weight
    FROM journey_touches
    WINDOW journey AS (PARTITION BY customer_id)
)
SELECT touchpoint_id, customer_id, distance AS days_to_conversion, distance <= 30 AS in_window,
    if(in_window, weight / sum(weight) OVER (PARTITION BY customer_id), 0) AS decay_share,
    decay_share * journey_value AS credit
FROM anchored
