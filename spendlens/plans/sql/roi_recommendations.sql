SELECT campaign_id, metric, mean AS current_value, goal::DOUBLE AS target_value, target_value - current_value AS gap,
    if(metric = 'true_roas' AND mean < 1.5, 'High', urgency) AS priority,
    if(metric = 'true_roas' AND mean < 1.5, 'Cost Optimization', topic) AS category,
    (row_number() OVER (PARTITION BY campaign_id ORDER BY priority, listed))::INT AS action_rank
FROM campaign_return_means
JOIN (
    VALUES (1, 'true_roas', 3, 'Medium', 'Revenue Optimization'),
        (2, 'contribution_roas', 2, 'High', 'Margin Improvement'),
        (3, 'clv_roas', 4, 'Medium', 'Customer Retention'),
        (4, 'composite_roi_score', 2, 'High', 'Strategy')
) targets (listed, metric, goal, urgency, topic) USING (metric)
WHERE mean < goal
