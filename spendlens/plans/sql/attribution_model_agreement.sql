WITH shares AS (
    SELECT touchpoint_id, model, part
    FROM credited_touches
    UNPIVOT (part FOR model IN (
        decay_share AS 'decay', position_weight AS 'position', equal_share AS 'equal', type_share AS 'type',
        ensemble_share AS 'ensemble'
    ))
)
SELECT a.model AS model_a, b.model AS model_b, avg(a.part) AS mean_a, avg(b.part) AS mean_b,
    if(least(stddev_samp(a.part), stddev_samp(b.part)) >= 1e-9, corr(a.part, b.part), NULL) AS correlation,
    coalesce(avg(correlation) OVER (), 0) AS agreement
FROM shares a
JOIN shares b ON a.touchpoint_id = b.touchpoint_id AND a.model < b.model
GROUP BY a.model, b.model
