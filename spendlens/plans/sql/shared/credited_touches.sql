-- Each touch's share under the four models and their ensemble.
SELECT *,
    0.3 * decay_share + 0.2 * position_weight + 0.3 * equal_share + 0.2 * type_share AS blend,
    blend / sum(blend) OVER (PARTITION BY customer_id) AS ensemble_share,
    ensemble_share * own_value AS attributed_revenue,
    ensemble_share * journey_value AS journey_credit
FROM (
    SELECT *,
        exp(-0.1::DOUBLE * days_to_conversion) AS time_decay_weight,
        coalesce(time_decay_weight / nullif(sum(time_decay_weight) OVER journey, 0), 1 / journey_length)
            AS decay_share,
        CASE
            WHEN journey_length = 1 THEN 1
            WHEN touchpoint_position IN (1, journey_length) THEN 0.4
            ELSE 0.2 / (journey_length - 2)
        END::DOUBLE AS position_weight,
        1 / journey_length AS equal_share,
        CASE touchpoint_type WHEN 'click' THEN 0.5 WHEN 'view' THEN 0.3 WHEN 'impression' THEN 0.2 ELSE 0.25 END
            AS type_weight,
        type_weight / sum(type_weight) OVER journey AS type_share
    FROM journey_touches
    WINDOW journey AS (PARTITION BY customer_id)
)
