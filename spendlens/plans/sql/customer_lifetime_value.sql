SELECT customer_id, count(*) AS touches, max(journey_value) AS total_value, total_value / touches AS avg_order_value,
    4 * avg_order_value AS annual_value, annual_value * (1 / 1.12 + 0.3 / 1.12 ** 2 + 0.09 / 1.12 ** 3) AS clv
FROM journey_touches
GROUP BY customer_id
