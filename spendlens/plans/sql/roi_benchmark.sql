SELECT campaign_id, metric, mean AS campaign_value, benchmark::DOUBLE AS benchmark_value,
    campaign_value / benchmark_value AS performance_ratio,
    campaign_value - benchmark_value AS performance_difference,
    greatest(0, least(100, 50 * performance_ratio)) AS percentile_estimate,
    avg(performance_ratio) OVER (PARTITION BY campaign_id) AS overall_ratio,
    CASE
        WHEN overall_ratio >= 1.2 THEN 'Excellent'
        WHEN overall_ratio >= 1 THEN 'Good'
        WHEN overall_ratio >= 0.8 THEN 'Average'
        ELSE 'Below Average'
    END AS rating
FROM campaign_return_means
JOIN (
    VALUES ('basic_roas', 4), ('true_roas', 2.5), ('contribution_roas', 1.8), ('clv_roas', 3),
        ('composite_roi_score', 2.5)
) benchmarks (metric, benchmark) USING (metric)
