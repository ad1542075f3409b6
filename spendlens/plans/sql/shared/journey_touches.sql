-- The distinct touches of known customers, each with its place in the journey and in the journey's paths.
SELECT *,
    coalesce(campaign_id, '(none)') AS campaign,
    if(
        platform IN ('amazon', 'walmart') AND touchpoint_type IN ('click', 'view', 'impression'),
        platform || ':' || touchpoint_type,
        'other'
    ) AS channel,
    coalesce(conversion_value, 0)::DOUBLE AS own_value,
    coalesce(abs(floor((epoch_us(conversion_timestamp) - epoch_us(touch_timestamp)) / 86400e6)), 0)::BIGINT
        AS days_to_conversion,
    row_number() OVER steps AS touchpoint_position,
    count(*) OVER journey AS journey_length,
    coalesce(sum(conversion_value) OVER journey, 0)::DOUBLE AS journey_value,
    count(if(conversion_value > 0, 1, NULL)) OVER (steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS path_number
FROM (SELECT DISTINCT * FROM touchpoints WHERE customer_id IS NOT NULL)
WINDOW journey AS (PARTITION BY customer_id),
    steps AS (PARTITION BY customer_id ORDER BY touch_timestamp, touchpoint_id)
