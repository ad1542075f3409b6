SELECT feature, if(is_constant OR target_constant, NULL, pearson) AS correlation, is_constant, target_constant,
    coalesce(abs(correlation) > 0.99, false) AS leaks
FROM (
    SELECT feature, corr(reading, target_revenue) AS pearson,
        coalesce(stddev_samp(reading) < 1e-9, true) AS is_constant,
        coalesce(stddev_samp(target_revenue) < 1e-9, true) AS target_constant
    FROM touch_features
    UNPIVOT (reading FOR feature IN (COLUMNS(* EXCLUDE (touchpoint_id, target_revenue))))
    GROUP BY feature
)
