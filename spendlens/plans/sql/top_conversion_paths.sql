SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INT AS path_rank, path, count(*) AS journeys,
    count(*) OVER () AS total_unique_paths
FROM (
    SELECT string_agg(coalesce(touchpoint_type, 'None'), ' -> ' ORDER BY touchpoint_position) AS path
    FROM journey_touches
    GROUP BY customer_id
)
GROUP BY path
QUALIFY path_rank <= 10
