SELECT journey_length, count(*) AS journeys, journeys / sum(journeys) OVER () AS journey_share,
    sum(journeys * journey_length) OVER () / sum(journeys) OVER () AS avg_journey_length
FROM journey_touches
WHERE touchpoint_position = 1
GROUP BY journey_length
