SELECT dimension, dimension_value, count(*) AS touches,
    sum(t.attributed_revenue) AS attributed_revenue, sum(t.journey_credit) AS journey_credit,
    avg(t.attributed_revenue) AS avg_attributed_revenue, avg(t.journey_credit) AS avg_journey_credit
FROM credited_touches
UNPIVOT (dimension_value FOR dimension IN (touchpoint_type, platform)) t
GROUP BY dimension, dimension_value
