WITH walks AS (
    SELECT ['start'] || list(channel ORDER BY touchpoint_position) || [if(max(own_value) > 0, 'conversion', 'lost')]
        AS states
    FROM journey_touches
    GROUP BY customer_id, path_number
)
SELECT from_state, to_state, count(*) AS moves, moves / sum(moves) OVER (PARTITION BY from_state) AS probability
FROM (SELECT unnest(states[:-2]) AS from_state, unnest(states[2:]) AS to_state FROM walks)
GROUP BY from_state, to_state
